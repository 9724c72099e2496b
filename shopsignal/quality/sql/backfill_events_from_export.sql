SELECT * FROM ({{exported_events}}) EXCEPT SELECT * FROM events_raw
