SELECT msg_partition, msg_offset, broker_time,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload'
         WHEN doc IS NULL THEN 'not_an_object'
         WHEN product_id IS NULL AND json_type(doc, 'product_id') <> 'NULL'
           OR user_id IS NULL AND json_type(doc, 'user_id') <> 'NULL'
           OR price IS NULL AND json_type(doc, 'price') <> 'NULL' THEN 'wrong_type'
         WHEN coalesce(user_session, '') = '' THEN 'no_session' END AS reason,
    payload
FROM ({{decoded_messages}})
WHERE reason IS NOT NULL
