WITH views AS (
    SELECT product_id, to_timestamp((floor(sec / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM ({{dated_events}})
    WHERE event_type = 'view' AND product_id IS NOT NULL AND sec IS NOT NULL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INTEGER AS product_rank,
    product_id, count(*) AS view_count
FROM views
GROUP BY window_start, product_id
QUALIFY product_rank <= 5
