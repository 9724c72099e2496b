SELECT *, {{event_second}} AS event_time_sec FROM events_raw WHERE user_session <> ''
