WITH paused AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY user_session ORDER BY sec) AS pause
    FROM ({{on_time_messages}})
    WHERE user_session <> ''
), pieces AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_session ORDER BY sec) AS piece FROM paused
)
SELECT user_session, to_timestamp(min(sec)) AS session_start, {{feature_aggregates}}, {{label_aggregate}}
FROM pieces
GROUP BY user_session, piece
