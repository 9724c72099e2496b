SELECT * FROM scored_sessions WHERE label IN (0, 1) AND score BETWEEN 0 AND 1
