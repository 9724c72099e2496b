SELECT user_session, {{feature_aggregates}}, {{label_aggregate}},
    (sum(copies) - count(*))::BIGINT AS repeats_dropped
FROM (SELECT *, count(*) AS copies FROM ({{dated_events}}) GROUP BY ALL)
WHERE user_session <> ''
GROUP BY user_session
