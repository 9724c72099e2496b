SELECT run_id, pct::INTEGER AS threshold_pct,
    count(*) FILTER (score > pct / 100 AND label = 1) AS true_positives,
    count(*) FILTER (score > pct / 100 AND label = 0) AS false_positives,
    count(*) FILTER (score <= pct / 100 AND label = 1) AS false_negatives,
    count(*) FILTER (score <= pct / 100 AND label = 0) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM ({{known_outcomes}}))
GROUP BY run_id, pct
