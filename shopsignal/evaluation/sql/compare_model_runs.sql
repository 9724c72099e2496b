WITH known AS ({{known_outcomes}}), shared AS (
    SELECT own.run_id, rival.run_id AS rival_id, label, {{mid_rank}} AS mid_rank,
        (own.score > 0.5) = (label = 1) AND (rival.score > 0.5) <> (label = 1) AS alone_right
    FROM known own JOIN known rival USING (user_session, label)
    WINDOW by_value AS (PARTITION BY own.run_id, rival.run_id ORDER BY own.score)
), sides AS (
    SELECT run_id, rival_id, count(*) AS sessions, count(*) FILTER (alone_right) AS alone_right,
        {{mid_rank_auc}} AS auc
    FROM shared
    GROUP BY run_id, rival_id
)
SELECT a.run_id AS run_a, b.run_id AS run_b, a.sessions AS shared_sessions,
    a.alone_right AS only_a_right, b.alone_right AS only_b_right, a.auc AS auc_a, b.auc AS auc_b
FROM sides a
JOIN sides b ON a.rival_id = b.run_id AND b.rival_id = a.run_id AND a.run_id < b.run_id
