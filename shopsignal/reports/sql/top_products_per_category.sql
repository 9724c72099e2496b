WITH products AS (
    SELECT category_id, product_id, {{type_count_aggregates}}, {{revenue_aggregate}} AS revenue
    FROM events_raw
    WHERE product_id IS NOT NULL AND category_id <> ''
    GROUP BY category_id, product_id
)
SELECT category_id, (row_number() OVER ranking)::INTEGER AS product_rank, * EXCLUDE (category_id)
FROM products
WHERE purchase_count > 0
WINDOW ranking AS (PARTITION BY category_id ORDER BY purchase_count DESC, view_count DESC, product_id)
QUALIFY product_rank <= 10
