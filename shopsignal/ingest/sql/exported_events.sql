SELECT event_time, event_type, product_id, category_id, user_id, user_session, price
FROM ({{parsed_export}})
WHERE reason IS NULL
