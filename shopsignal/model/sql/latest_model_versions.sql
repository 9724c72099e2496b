WITH names AS (
    SELECT model_name, count(*) AS run_count, count(*) - count(model_version) AS failed_runs
    FROM model_runs
    GROUP BY model_name
), latest AS (
    SELECT DISTINCT ON (model_name) * FROM model_runs
    WHERE model_version IS NOT NULL
    ORDER BY model_version DESC, run_id DESC
)
SELECT names.*, model_version, run_id, registered_at, num_trees, max_depth, logged_auc
FROM names LEFT JOIN latest USING (model_name)
