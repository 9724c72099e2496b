SELECT user_session, {{feature_aggregates}}, {{label_aggregate}}
FROM ({{dated_events}})
WHERE user_session <> ''
GROUP BY user_session
