WITH priced AS (
    SELECT * FROM ({{dated_events}}) WHERE product_id IS NOT NULL AND sec IS NOT NULL AND isfinite(price) AND price > 0
), seconds AS (
    SELECT product_id, sec, max(price) AS price, lag(max(price)) OVER (PARTITION BY product_id ORDER BY sec) AS previous
    FROM priced
    GROUP BY product_id, sec
), periods AS (
    SELECT product_id, sec AS began, lead(sec) OVER (PARTITION BY product_id ORDER BY sec) AS ended, price, previous
    FROM seconds
    WHERE price IS DISTINCT FROM previous
)
SELECT product_id, to_timestamp(began) AS valid_from, to_timestamp(ended) AS valid_to, periods.price,
    previous AS previous_price, {{type_count_aggregates}}
FROM periods JOIN priced USING (product_id)
WHERE sec >= began AND (ended IS NULL OR sec < ended)
GROUP BY product_id, began, ended, periods.price, previous
