SELECT to_timestamp(floor(sec / 3600) * 3600) AS window_start, count(*) AS event_count,
    {{type_count_aggregates}}, {{revenue_aggregate}} AS revenue
FROM ({{on_time_messages}})
GROUP BY window_start
