SELECT user_session, {{feature_aggregates}}, {{label_aggregate}}
FROM ({{decoded_messages}})
WHERE user_session <> ''
GROUP BY user_session
