-- The sessions that the out-of-time evaluation scores.
SELECT user_session, {{feature_aggregates}}, {{label_aggregate}}
FROM ({{timed_session_events}})
GROUP BY user_session
HAVING min(event_date) >= DATE '2019-11-01' AND isfinite(total_session_value)
