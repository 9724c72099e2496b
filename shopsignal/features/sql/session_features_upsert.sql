SELECT user_session, {{feature_aggregates}}, {{label_aggregate}},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change_kind
FROM (
    SELECT user_session, event_type, price, sec, false AS is_new FROM ({{dated_events}})
    UNION ALL
    SELECT user_session, event_type, price, sec, true FROM ({{decoded_messages}})
)
WHERE user_session <> ''
GROUP BY user_session
