SELECT make_timestamp(epoch_us(received_at))::DATE AS request_date, count(*) AS request_count,
    count(*) FILTER (NOT is_valid) AS unanswered,
    count(*) FILTER (list_count(x) < 4) AS null_feature,
    count(*) FILTER (len([v FOR v IN x IF NOT isfinite(v)]) > 0) AS non_finite_feature,
    count(*) FILTER (len([v FOR v IN [x[1], x[2], x[4]] IF isfinite(v) AND v <> abs(floor(v))]) > 0)
        AS impossible_feature,
    count(*) FILTER (coalesce(user_session, '') = '') AS no_session
FROM (SELECT DISTINCT * FROM ({{checked_requests}}))
GROUP BY request_date
