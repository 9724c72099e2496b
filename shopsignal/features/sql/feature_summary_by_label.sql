SELECT label, feature, count(*) AS value_count, count(*) FILTER (value = 0) AS zero_count,
    min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
    list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS p99_value
FROM (SELECT label, {{feature_unnesting}} FROM labeled_sessions)
WHERE isfinite(value)
GROUP BY label, feature
