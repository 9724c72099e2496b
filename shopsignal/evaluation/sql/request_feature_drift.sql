WITH trained AS (
    SELECT * FROM (SELECT {{feature_unnesting}} FROM labeled_sessions) WHERE isfinite(value)
), sent AS (
    SELECT * FROM (
        SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
            {{feature_unnesting}}
        FROM (SELECT DISTINCT * FROM scoring_requests)
    ) WHERE isfinite(value)
), cut AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM trained GROUP BY feature)
), trained_bins AS (
    SELECT feature, list(len([c FOR c IN cuts IF c < value])) AS expected
    FROM trained JOIN cut USING (feature)
    GROUP BY feature
), sent_bins AS (
    SELECT week_start, feature, len(cuts) + 1 AS bins, list(len([c FOR c IN cuts IF c < value])) AS actual
    FROM sent JOIN cut USING (feature)
    GROUP BY week_start, feature, bins
), shares AS (
    SELECT week_start, feature, len(actual) AS value_count,
        (len([b FOR b IN actual IF b = bin]) + 0.5) / (len(actual) + 0.5 * bins) AS a,
        (len([b FOR b IN expected IF b = bin]) + 0.5) / (len(expected) + 0.5 * bins) AS e
    FROM (SELECT *, unnest(range(bins)) AS bin FROM sent_bins JOIN trained_bins USING (feature))
)
SELECT week_start, feature, value_count, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL
