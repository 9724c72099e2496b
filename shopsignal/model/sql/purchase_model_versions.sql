SELECT run_id, model_version, registered_at
FROM model_runs
WHERE model_name = 'PurchasePredictionModel' AND model_version IS NOT NULL
