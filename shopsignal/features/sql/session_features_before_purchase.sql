WITH timed AS ({{timed_session_events}}), sessions AS (
    SELECT user_session, min(sec) FILTER (event_type = 'purchase') AS bought_at FROM timed GROUP BY user_session
)
SELECT sessions.user_session, {{feature_aggregates}}, (bought_at IS NOT NULL)::INTEGER AS label
FROM sessions
LEFT JOIN timed ON timed.user_session = sessions.user_session AND sec < coalesce(bought_at, 1e18)
GROUP BY sessions.user_session, bought_at
