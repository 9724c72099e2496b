SELECT * FROM labeled_sessions WHERE isfinite(total_session_value) AND label IN (0, 1)
