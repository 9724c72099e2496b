WITH placed AS (
    SELECT *, avg(label) OVER run AS run_rate, sum(label) OVER run AS run_purchases,
        10 * (row_number() OVER (run ORDER BY score DESC, user_session) - 1) // count(*) OVER run + 1 AS tenth
    FROM ({{known_outcomes}})
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, tenth::INTEGER AS decile, count(*) AS session_count, count(*) FILTER (label = 1) AS purchases,
    min(score) AS min_score, avg(label) / nullif(run_rate, 0) AS lift,
    sum(sum(label)) OVER (PARTITION BY run_id ORDER BY tenth) / nullif(run_purchases, 0) AS captured_share
FROM placed
GROUP BY run_id, tenth, run_rate, run_purchases
