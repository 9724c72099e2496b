WITH points AS (
    SELECT run_id, score, label,
        count(*) FILTER (label = 1) OVER from_top AS true_positives,
        count(*) FILTER (label = 0) OVER from_top AS false_positives,
        true_positives / nullif(sum(label) OVER run, 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate,
        true_positives / (true_positives + false_positives) AS precision_rate
    FROM ({{known_outcomes}})
    WINDOW run AS (PARTITION BY run_id), from_top AS (PARTITION BY run_id ORDER BY score DESC)
), runs AS (
    SELECT run_id, avg(precision_rate) FILTER (label = 1) AS average_precision FROM points GROUP BY run_id
)
SELECT DISTINCT * EXCLUDE (label) FROM points JOIN runs USING (run_id)
