SELECT user_session, {{feature_aggregates}}, {{label_aggregate}}
FROM (SELECT *, {{event_second}} AS sec FROM ({{exported_events}}))
WHERE user_session <> ''
GROUP BY user_session
