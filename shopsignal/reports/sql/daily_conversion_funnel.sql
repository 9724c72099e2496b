WITH sessions AS (
    SELECT min(event_date) AS session_date, min(sec) FILTER (event_type = 'view') AS step_1,
        list(sec) FILTER (event_type = 'cart') AS carts,
        list(sec) FILTER (event_type = 'purchase') AS purchases
    FROM ({{timed_session_events}})
    GROUP BY user_session
), carted AS (
    SELECT *, list_min([cart FOR cart IN carts IF cart >= step_1]) AS step_2 FROM sessions
), purchased AS (
    SELECT *, list_min([purchase FOR purchase IN purchases IF purchase >= step_2]) AS step_3 FROM carted
)
SELECT session_date, count(*) AS session_count,
    count(step_1) AS viewed, count(step_2) AS carted, count(step_3) AS purchased,
    count(purchases) AS any_purchase, avg(step_3 - step_1) AS mean_seconds_to_purchase
FROM purchased
GROUP BY session_date
