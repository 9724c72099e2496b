WITH versions AS (
    SELECT model_version, max(run_id) AS run_id, lag(model_version) OVER (ORDER BY model_version) AS previous_version
    FROM ({{purchase_model_versions}})
    GROUP BY model_version
), inputs AS (
    SELECT DISTINCT request_id, x, versions.* FROM ({{checked_requests}}), versions WHERE is_valid
), answers AS (
    SELECT * FROM inputs JOIN ({{forest_probabilities}}) USING (run_id, x)
)
SELECT later.model_version, later.previous_version, count(*) AS request_count,
    count(*) FILTER (later.predicted_purchase > earlier.predicted_purchase) AS newly_predicted,
    count(*) FILTER (later.predicted_purchase < earlier.predicted_purchase) AS no_longer_predicted,
    avg(later.probability - earlier.probability) AS mean_change,
    avg(abs(later.probability - earlier.probability)) AS mean_absolute_change
FROM answers later
JOIN answers earlier ON earlier.request_id = later.request_id AND earlier.model_version = later.previous_version
GROUP BY later.model_version, later.previous_version
