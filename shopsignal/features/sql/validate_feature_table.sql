SELECT label, count(*) AS label_count, (SELECT count(*) FROM labeled_sessions) AS row_count
FROM labeled_sessions
GROUP BY label
