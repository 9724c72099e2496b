WITH timed AS (SELECT * FROM ({{timed_session_events}}) WHERE product_id IS NOT NULL),
purchases AS (SELECT * FROM timed WHERE event_type = 'purchase'),
carts AS (
    SELECT *, max(sec) OVER (PARTITION BY user_session, product_id) AS last_cart
    FROM timed
    WHERE event_type = 'cart'
)
SELECT user_session, product_id, to_timestamp(last_cart) AS last_cart_time, count(*) AS cart_count,
    max(price) FILTER (sec = last_cart AND isfinite(price)) AS price,
    EXISTS (
        FROM purchases p WHERE p.user_session = carts.user_session AND p.product_id <> carts.product_id
    ) AS bought_other
FROM carts
WHERE NOT EXISTS (
    FROM purchases p
    WHERE p.user_session = carts.user_session AND p.product_id = carts.product_id AND p.sec >= last_cart
)
GROUP BY user_session, product_id, last_cart
