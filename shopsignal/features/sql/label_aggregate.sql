(count(*) FILTER (event_type = 'purchase') > 0)::INTEGER AS label
