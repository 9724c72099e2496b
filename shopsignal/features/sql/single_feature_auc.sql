WITH ranked AS (
    SELECT *, {{mid_rank}} AS mid_rank
    FROM (SELECT label, {{feature_unnesting}} FROM ({{training_rows}}))
    WINDOW by_value AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    count(DISTINCT value) AS distinct_values, {{mid_rank_auc}} AS roc_auc
FROM ranked
GROUP BY feature
