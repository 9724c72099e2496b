-- The true counts that the rolling reach estimates.
WITH timed AS (SELECT * FROM ({{dated_events}}) WHERE sec IS NOT NULL)
SELECT event_date, count(*) AS event_count, count(DISTINCT user_id) AS day_users,
    count(DISTINCT nullif(user_session, '')) AS day_sessions,
    (SELECT count(DISTINCT week.user_id) FROM timed week
     WHERE week.event_date BETWEEN timed.event_date - 6 AND timed.event_date) AS week_users
FROM timed
GROUP BY event_date
