WITH scored AS (
    SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date, score,
        CASE WHEN label IN (0, 1) THEN label END AS label, least(greatest(score, 0.000001), 0.999999) AS p
    FROM scored_sessions
    WHERE score BETWEEN 0 AND 1
), ranked AS (
    SELECT *, {{mid_rank}} AS mid_rank
    FROM scored
    WINDOW by_value AS (PARTITION BY run_id, score_date, label IS NULL ORDER BY score)
)
SELECT run_id, score_date, model_name, model_version, count(*) AS scored_count, avg(score) AS mean_score,
    count(label) AS labeled_count, avg(label) AS purchase_rate,
    avg(CASE label WHEN 1 THEN -ln(p) WHEN 0 THEN -ln(1 - p) END) AS log_loss, {{mid_rank_auc}} AS roc_auc
FROM ranked LEFT JOIN model_runs USING (run_id)
GROUP BY run_id, score_date, model_name, model_version
