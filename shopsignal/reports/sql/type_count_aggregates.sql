count(*) FILTER (event_type = 'view') AS view_count,
count(*) FILTER (event_type = 'cart') AS cart_count,
count(*) FILTER (event_type = 'purchase') AS purchase_count
