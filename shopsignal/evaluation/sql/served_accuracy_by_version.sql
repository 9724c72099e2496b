WITH answered AS (
    SELECT *, date_trunc('second', received_at) + INTERVAL 1 HOUR > (SELECT max(received_at) FROM scoring_requests)
        AS is_pending
    FROM ({{score_requests_as_of_version}}) JOIN ({{stream_request_outcomes}}) USING (request_id)
    WHERE probability IS NOT NULL
), ranked AS (
    SELECT model_version, outcome AS label, round(probability, 9) AS score, {{mid_rank}} AS mid_rank
    FROM answered
    WHERE NOT is_pending
    WINDOW by_value AS (PARTITION BY model_version ORDER BY round(probability, 9))
    UNION ALL BY NAME
    SELECT model_version FROM answered WHERE is_pending
)
SELECT model_version, count(label) AS scored_count, count(*) FILTER (label = 1) AS purchases,
    count(*) FILTER (score > 0.5 AND label = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND label = 0) AS false_positives,
    avg((score - label) ** 2) AS brier_score, {{mid_rank_auc}} AS roc_auc,
    count(*) FILTER (label IS NULL) AS pending_count
FROM ranked
GROUP BY model_version
