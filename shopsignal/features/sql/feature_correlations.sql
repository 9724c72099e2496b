WITH sessions AS ({{training_rows}}), cells AS (
    SELECT user_session, {{feature_unnesting}}, unnest([1, 2, 3, 4]) AS place FROM sessions
    UNION ALL
    SELECT user_session, 'label', label, 5 FROM sessions
), ranked AS (
    SELECT *, {{mid_rank}} AS mid_rank FROM cells WINDOW by_value AS (PARTITION BY feature ORDER BY value)
)
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS row_count,
    nullif(corr(a.value, b.value), 'NaN') AS pearson,
    nullif(corr(a.mid_rank, b.mid_rank), 'NaN') AS spearman
FROM ranked a
JOIN ranked b ON a.user_session = b.user_session AND a.place < b.place
GROUP BY column_a, column_b
