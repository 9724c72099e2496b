WITH running AS (
    SELECT user_session, sec,
        count(*) FILTER (event_type = 'view') OVER so_far AS view_count,
        count(*) FILTER (event_type = 'cart') OVER so_far AS cart_count,
        sum(price) OVER so_far AS price_sum,
        sec - min(sec) OVER so_far AS session_duration_seconds,
        count(*) FILTER (event_type = 'purchase') OVER so_far AS purchases,
        count(*) FILTER (event_type = 'purchase') OVER (PARTITION BY user_session) AS all_purchases
    FROM ({{timed_session_events}})
    WINDOW so_far AS (PARTITION BY user_session ORDER BY sec)
)
SELECT DISTINCT ON (user_session, sec) user_session, to_timestamp(sec) AS as_of, view_count, cart_count,
    CASE WHEN NOT isnan(price_sum) THEN price_sum ELSE 0 END AS total_session_value,
    session_duration_seconds, purchases > 0 AS has_purchased, all_purchases > purchases AS purchases_later
FROM running
