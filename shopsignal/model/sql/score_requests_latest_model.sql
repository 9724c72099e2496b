SELECT DISTINCT request_id, model_version, probability, predicted_purchase FROM ({{score_request_stream}})
