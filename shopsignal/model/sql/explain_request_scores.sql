WITH inputs AS (
    SELECT DISTINCT request_id, run_id, x FROM ({{checked_requests}}), ({{latest_purchase_model}}) WHERE is_valid
)
SELECT request_id, avg(rate) FILTER (node_no = 0) AS base_value,
    sum(if(credited = 0, credit, 0)) / count(DISTINCT tree_no) AS from_views,
    sum(if(credited = 1, credit, 0)) / count(DISTINCT tree_no) AS from_carts,
    sum(if(credited = 2, credit, 0)) / count(DISTINCT tree_no) AS from_value,
    sum(if(credited = 3, credit, 0)) / count(DISTINCT tree_no) AS from_duration,
    avg(rate) FILTER (feature_index = -1) AS probability
FROM inputs JOIN ({{forest_walks}}) USING (run_id, x)
GROUP BY request_id
