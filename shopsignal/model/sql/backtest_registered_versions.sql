WITH inputs AS (
    SELECT *, [view_count, cart_count, total_session_value, session_duration_seconds]::DOUBLE[] AS x
    FROM ({{training_rows}}), ({{purchase_model_versions}})
), ranked AS (
    SELECT run_id, model_version, label, round(probability, 9) AS score, {{mid_rank}} AS mid_rank
    FROM inputs JOIN ({{forest_probabilities}}) USING (run_id, x)
    WINDOW by_value AS (PARTITION BY run_id ORDER BY round(probability, 9))
)
SELECT run_id, model_version, count(*) AS session_count,
    count(*) FILTER (score > 0.5 AND label = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND label = 0) AS false_positives,
    avg((score - label) ** 2) AS brier_score, {{mid_rank_auc}} AS roc_auc
FROM ranked
GROUP BY run_id, model_version
