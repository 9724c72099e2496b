SELECT * FROM ({{dated_events}}) WHERE user_session <> '' AND sec IS NOT NULL
