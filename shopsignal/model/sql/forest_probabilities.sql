SELECT run_id, x, avg(rate) AS probability, (probability > 0.5)::INTEGER AS predicted_purchase
FROM ({{forest_walks}})
WHERE feature_index = -1
GROUP BY run_id, x
