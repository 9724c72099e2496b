-- Every node that each distinct (run_id, x) of the relation inputs visits, with the step into it.
WITH RECURSIVE nodes AS (
    SELECT *, weight_1 / (weight_0 + weight_1) AS rate FROM forest_nodes
), walks AS (
    SELECT x, nodes.*, -1 AS credited, 0::DOUBLE AS credit
    FROM (SELECT DISTINCT run_id, x FROM inputs) starts
    JOIN nodes ON nodes.run_id = starts.run_id AND node_no = 0
    UNION ALL
    SELECT x, child.*, parent.feature_index, child.rate - parent.rate
    FROM walks parent
    JOIN nodes child ON child.run_id = parent.run_id AND child.tree_no = parent.tree_no
        AND child.node_no = if(x[parent.feature_index + 1] <= parent.threshold, parent.left_no, parent.right_no)
)
SELECT * FROM walks
