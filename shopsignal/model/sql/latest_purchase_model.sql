SELECT run_id, model_version FROM ({{purchase_model_versions}}) ORDER BY model_version DESC, run_id DESC LIMIT 1
