WITH requests AS (
    SELECT DISTINCT * FROM ({{checked_requests}}) WHERE is_valid AND user_session <> ''
), recomputed AS (
    SELECT request_id, count(sec) AS events, {{feature_aggregates}}
    FROM (SELECT request_id, received_at, user_session FROM requests) asked
    LEFT JOIN ({{timed_session_events}}) timed
        ON timed.user_session = asked.user_session AND sec * 1000000 <= epoch_us(received_at)
    GROUP BY request_id
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS request_date, feature, count(*) AS request_count,
    count(*) FILTER (events = 0) AS no_event_count,
    count(*) FILTER (sent.value - own.value > 0.005) AS too_high,
    count(*) FILTER (own.value - sent.value > 0.005) AS too_low
FROM (SELECT request_id, received_at, {{feature_unnesting}} FROM requests) sent
JOIN (SELECT request_id, events, {{feature_unnesting}} FROM recomputed) own USING (request_id, feature)
GROUP BY request_date, feature
