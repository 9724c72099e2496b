SELECT event_time, event_type, product_id, category_id, user_id, user_session, price
FROM ({{decoded_messages}})
