WITH timed AS (SELECT * FROM ({{timed_session_events}}) WHERE user_id IS NOT NULL), starts AS (
    SELECT user_id, user_session, min(sec) AS began,
        rank() OVER (PARTITION BY user_id ORDER BY min(sec)) - 1 AS prior_sessions
    FROM timed
    GROUP BY user_id, user_session
)
SELECT starts.user_id, starts.user_session, to_timestamp(began) AS session_start, prior_sessions,
    count(*) FILTER (event_type = 'purchase') AS prior_purchases,
    {{revenue_aggregate}} AS prior_spend,
    count(*) FILTER (event_type = 'view' AND sec >= began - 604800) AS views_last_7_days,
    began - max(sec) AS seconds_since_last_event
FROM starts
LEFT JOIN timed ON timed.user_id = starts.user_id AND sec < began
GROUP BY starts.user_id, starts.user_session, began, prior_sessions
