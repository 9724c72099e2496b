-- The sessions that the early-intent model is tested on, with the features of their first two minutes.
WITH timed AS (
    SELECT *, min(sec) OVER whole + 120 AS opening_end,
        min(sec) FILTER (event_type = 'purchase') OVER whole AS bought_at
    FROM ({{timed_session_events}})
    WINDOW whole AS (PARTITION BY user_session)
)
SELECT user_session, {{feature_aggregates}}, (bought_at IS NOT NULL)::INTEGER AS label
FROM timed
WHERE sec <= opening_end AND (bought_at IS NULL OR bought_at > opening_end)
    AND ('0x' || md5(user_session)[:8])::BIGINT % 10 >= 8
GROUP BY user_session, bought_at
HAVING isfinite(total_session_value)
