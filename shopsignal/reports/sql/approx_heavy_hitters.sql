WITH keys AS (
    SELECT unnest(['user_session', 'user_id', 'product_id']) AS key_column,
        unnest([nullif(user_session, ''), user_id::VARCHAR, product_id::VARCHAR]) AS key_value
    FROM events_raw
)
SELECT key_column, key_value, (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS total_rows,
    count(*) AS estimated_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
QUALIFY 100 * estimated_rows >= total_rows
