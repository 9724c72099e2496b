-- Every message with its JSON object (doc), its seven event fields and its parsed time.
-- DuckDB treats text after the object and repeated keys in its own way; tests cover those by example.
WITH objects AS (
    SELECT *, try(decode(payload)) AS text,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM topic_messages
), fields AS (
    SELECT msg_partition, msg_offset, broker_time, payload, doc,
        doc ->> 'event_time' AS event_time,
        doc ->> 'event_type' AS event_type,
        CASE WHEN json_type(doc, 'product_id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> 'product_id' AS BIGINT) END AS product_id,
        doc ->> 'category_id' AS category_id,
        CASE WHEN json_type(doc, 'user_id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS user_id,
        doc ->> 'user_session' AS user_session,
        CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(doc ->> 'price' AS DOUBLE) END AS price
    FROM objects
)
SELECT *, {{event_second}} AS sec FROM fields
