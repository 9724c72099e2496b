WITH delays AS (
    SELECT floor(epoch(broker_time))::BIGINT AS arrival, arrival - sec AS delay FROM ({{decoded_messages}})
), hours AS (
    SELECT to_timestamp(floor(arrival / 3600) * 3600) AS hour_start,
        count(*) AS message_count, count(delay) AS timed_count,
        count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 7200) AS late_count,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS sorted
    FROM delays
    GROUP BY hour_start
)
SELECT * EXCLUDE (sorted),
    sorted[(timed_count + 1) // 2] AS median_delay,
    sorted[(99 * timed_count + 99) // 100] AS p99_delay,
    sorted[-1] AS max_delay
FROM hours
