WITH inputs AS (
    SELECT *, [view_count, cart_count, total_session_value, session_duration_seconds]::DOUBLE[] AS x
    FROM ({{stream_session_features}}), ({{latest_purchase_model}})
)
SELECT * EXCLUDE (run_id, x, label, model_version) FROM inputs JOIN ({{forest_probabilities}}) USING (run_id, x)
