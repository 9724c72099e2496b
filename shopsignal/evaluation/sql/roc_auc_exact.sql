WITH ranked AS (
    SELECT *, {{mid_rank}} AS mid_rank
    FROM ({{known_outcomes}})
    WINDOW by_value AS (PARTITION BY run_id ORDER BY score)
)
SELECT run_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    {{mid_rank_auc}} AS roc_auc
FROM ranked
GROUP BY run_id
