SELECT request_id, asked.user_session, received_at, (count(sec) > 0)::INTEGER AS outcome,
    to_timestamp(min(sec)) AS first_purchase_time
FROM scoring_requests asked
LEFT JOIN (SELECT * FROM ({{timed_session_events}}) WHERE event_type = 'purchase') bought
    ON bought.user_session = asked.user_session
    AND sec * 1000000 > epoch_us(received_at) AND sec * 1000000 <= epoch_us(received_at) + 3600000000
WHERE asked.user_session <> ''
GROUP BY request_id, asked.user_session, received_at
