WITH bins AS (
    SELECT run_id, least(floor(10 * score), 9)::INTEGER AS score_bin, count(*) AS session_count,
        count(*) FILTER (label = 1) AS purchases, avg(score) AS mean_score, avg(label) AS purchase_rate
    FROM ({{known_outcomes}})
    GROUP BY run_id, score_bin
)
SELECT *,
    sum(session_count * abs(mean_score - purchase_rate)) OVER run / sum(session_count) OVER run
        AS calibration_error
FROM bins
WINDOW run AS (PARTITION BY run_id)
