-- For each view and cart, the state of the session's next event: the input of the purchase reach.
WITH steps AS (
    SELECT user_session, sec, event_type, coalesce(category_id, '') AS category_id,
        list_position(['view', 'cart', 'purchase'], event_type) AS stage
    FROM ({{timed_session_events}})
    WHERE stage IS NOT NULL
)
SELECT category_id, event_type,
    lead(category_id) OVER walk AS next_category_id, lead(event_type) OVER walk AS next_event_type
FROM steps
WINDOW walk AS (PARTITION BY user_session ORDER BY sec, stage, category_id)
QUALIFY event_type <> 'purchase'
