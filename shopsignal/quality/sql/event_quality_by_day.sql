SELECT event_date, count(*) AS event_count,
    count(*) FILTER (coalesce(event_time, event_type, category_id, user_session) IS NULL
                     AND coalesce(product_id, user_id, price) IS NULL) AS all_null,
    count(*) FILTER (coalesce(user_session, '') = '') AS no_session,
    count(*) FILTER (coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase')) AS other_type,
    count(*) FILTER (product_id IS NULL) AS no_product,
    count(*) FILTER (user_id IS NULL) AS no_user,
    count(*) FILTER (price IS NULL) AS null_price,
    count(*) FILTER (NOT isfinite(price)) AS non_finite_price,
    count(*) FILTER (isfinite(price) AND price <= 0) AS non_positive_price
FROM ({{dated_events}})
GROUP BY event_date
