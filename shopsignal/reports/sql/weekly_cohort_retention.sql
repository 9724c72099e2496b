WITH weeks AS (
    SELECT user_id, event_type, date_trunc('week', event_date)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM ({{dated_events}})
    WHERE user_id IS NOT NULL AND sec IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
    active_users / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
