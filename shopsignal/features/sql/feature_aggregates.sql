-- The four features, over rows with event_type, price and sec.
count(*) FILTER (event_type = 'view') AS view_count,
count(*) FILTER (event_type = 'cart') AS cart_count,
CASE WHEN NOT isnan(sum(price)) THEN sum(price) ELSE 0 END AS total_session_value,
coalesce(max(sec) - min(sec), 0) AS session_duration_seconds
