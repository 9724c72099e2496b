WITH asked AS (
    SELECT DISTINCT ON (request_id) *
    FROM ({{checked_requests}}) LEFT JOIN ({{purchase_model_versions}}) ON registered_at <= received_at
    ORDER BY model_version DESC, run_id DESC
), inputs AS (SELECT * FROM asked WHERE is_valid)
SELECT request_id, model_version, probability, predicted_purchase
FROM asked LEFT JOIN ({{forest_probabilities}}) USING (run_id, x)
