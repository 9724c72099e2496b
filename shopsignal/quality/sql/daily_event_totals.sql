-- What the folders of the compacted table hold, apart from their number of files.
SELECT event_date, count(*) AS event_count, count(DISTINCT nullif(user_session, '')) AS session_count,
    coalesce(sum(price) FILTER (isfinite(price)), 0) AS price_sum
FROM ({{dated_events}})
GROUP BY event_date
