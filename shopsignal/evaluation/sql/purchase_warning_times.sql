WITH inputs AS (
    SELECT *, [view_count, cart_count, total_session_value, session_duration_seconds]::DOUBLE[] AS x
    FROM ({{session_running_features}}), ({{latest_purchase_model}})
), sessions AS (
    SELECT make_timestamp(epoch_us(min(as_of)))::DATE AS session_date,
        epoch(min(as_of) FILTER (predicted_purchase = 1)) AS warned_at,
        epoch(min(as_of) FILTER (has_purchased)) AS bought_at
    FROM inputs JOIN ({{forest_probabilities}}) USING (run_id, x)
    GROUP BY user_session
)
SELECT session_date, count(*) AS session_count, count(bought_at) AS buying_sessions,
    count(*) FILTER (warned_at < bought_at) AS warned_in_time,
    count(*) FILTER (warned_at >= bought_at) AS warned_too_late,
    count(warned_at) FILTER (bought_at IS NULL) AS false_alarms,
    avg(bought_at - warned_at) FILTER (warned_at < bought_at) AS mean_lead_seconds
FROM sessions
GROUP BY session_date
