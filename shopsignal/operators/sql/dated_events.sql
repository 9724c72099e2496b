-- All stored events, with their parsed time and UTC day.
SELECT *, {{event_second}} AS sec, make_timestamp(sec * 1000000)::DATE AS event_date
FROM events_raw
