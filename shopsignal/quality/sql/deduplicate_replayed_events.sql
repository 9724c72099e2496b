SELECT *, count(*) AS copies FROM events_raw GROUP BY ALL
