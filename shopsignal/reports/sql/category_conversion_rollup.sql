SELECT ['category_day', 'category', 'day', 'total'][grouping(category_id, event_date) + 1] AS grain,
    category_id, event_date, {{type_count_aggregates}}, {{revenue_aggregate}} AS revenue,
    count(DISTINCT user_session) AS session_count,
    count(DISTINCT user_session) FILTER (event_type = 'purchase') AS buying_sessions,
    buying_sessions / session_count AS conversion_rate
FROM (SELECT * REPLACE (coalesce(category_id, '') AS category_id) FROM ({{timed_session_events}}))
GROUP BY CUBE (category_id, event_date)
HAVING count(*) > 0
