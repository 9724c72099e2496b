WITH timely AS (SELECT * FROM ({{on_time_messages}}) WHERE user_session <> '' AND product_id IS NOT NULL)
SELECT user_session, product_id, to_timestamp(sec) AS cart_time, max(price) FILTER (isfinite(price)) AS price
FROM timely cart
WHERE event_type = 'cart' AND NOT EXISTS (
    FROM timely purchase
    WHERE purchase.event_type = 'purchase' AND purchase.user_session = cart.user_session
        AND purchase.product_id = cart.product_id AND purchase.sec BETWEEN cart.sec AND cart.sec + 1800
)
GROUP BY user_session, product_id, sec
