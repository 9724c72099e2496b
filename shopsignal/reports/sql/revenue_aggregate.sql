coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price)), 0)
