WITH minutes AS (
    SELECT *,
        count(sec) OVER (PARTITION BY user_session ORDER BY sec RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
    FROM ({{dated_events}})
    WHERE user_session <> ''
)
SELECT user_session, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    coalesce(max(sec) - min(sec), 0) AS span_seconds, max(n) AS peak_minute_events
FROM minutes
GROUP BY user_session
HAVING user_count > 1 OR span_seconds > 86400 OR peak_minute_events >= 30
