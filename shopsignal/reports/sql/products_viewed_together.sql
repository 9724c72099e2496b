WITH views AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM events_raw ANTI JOIN ({{suspect_sessions}}) USING (user_session)
    WHERE event_type = 'view' AND product_id IS NOT NULL AND user_session <> ''
    GROUP BY user_session, product_id
), pairs AS (
    SELECT one.product_id, other.product_id AS other_product_id, count(*) AS shared_sessions,
        one.sessions AS product_sessions, other.sessions AS other_sessions
    FROM views one JOIN views other ON one.user_session = other.user_session AND one.product_id <> other.product_id
    GROUP BY ALL
)
SELECT product_id,
    row_number() OVER (
        PARTITION BY product_id ORDER BY shared_sessions DESC, other_sessions, other_product_id
    )::INT AS other_rank,
    other_product_id, shared_sessions, product_sessions, other_sessions,
    shared_sessions / sqrt(product_sessions * other_sessions) AS similarity
FROM pairs
QUALIFY other_rank <= 10
