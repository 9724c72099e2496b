WITH fields AS (
    SELECT broker_time, entry.key AS field_name,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN entry.type = 'VARCHAR' THEN 'string'
             ELSE lower(entry.type) END AS json_type
    FROM ({{decoded_messages}}), json_each(doc) entry
)
SELECT field_name, json_type, count(*) AS message_count,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    json_type IN ('number', 'null') AND field_name IN ('product_id', 'user_id', 'price')
    OR json_type IN ('string', 'null')
       AND field_name IN ('event_time', 'event_type', 'category_id', 'user_session') AS is_expected
FROM fields
GROUP BY field_name, json_type
