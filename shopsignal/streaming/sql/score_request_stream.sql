WITH asked AS (SELECT * FROM ({{checked_requests}}), ({{latest_purchase_model}})),
inputs AS (SELECT * FROM asked WHERE is_valid)
SELECT request_id, received_at, model_version, probability, predicted_purchase
FROM asked LEFT JOIN ({{forest_probabilities}}) USING (run_id, x)
