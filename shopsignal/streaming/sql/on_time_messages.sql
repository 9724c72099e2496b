SELECT * FROM ({{decoded_messages}})
WHERE sec * 1000000 BETWEEN epoch_us(broker_time) - 7200000000 AND epoch_us(broker_time) + 300000000
