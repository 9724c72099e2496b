WITH paused AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS pause
    FROM ({{dated_events}})
    WHERE user_id IS NOT NULL AND sec IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY sec) AS visit_no FROM paused
)
SELECT user_id, to_timestamp(min(sec)) AS visit_start, visit_no, count(*) AS event_count,
    {{feature_aggregates}}, {{label_aggregate}}
FROM numbered
GROUP BY user_id, visit_no
