SELECT user_id, count(DISTINCT nullif(user_session, '')) AS session_count,
    count(DISTINCT nullif(user_session, '')) FILTER (event_type = 'purchase') AS buying_sessions,
    {{type_count_aggregates}}, {{revenue_aggregate}} AS spend,
    to_timestamp(min(sec)) AS first_seen, to_timestamp(max(sec)) AS last_seen,
    to_timestamp(max(sec) FILTER (event_type = 'purchase')) AS last_purchase
FROM ({{dated_events}})
WHERE user_id IS NOT NULL
GROUP BY user_id
