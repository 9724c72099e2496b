WITH exported AS ({{exported_events}}), tagged AS (
    SELECT 'exported' AS kind, * FROM exported
    UNION ALL SELECT 'stored', * FROM events_raw
    UNION ALL SELECT 'matched', * FROM (FROM exported INTERSECT ALL FROM events_raw)
    UNION ALL SELECT 'missing', * FROM (FROM exported EXCEPT ALL FROM events_raw)
    UNION ALL SELECT 'surplus', * FROM (FROM events_raw EXCEPT ALL FROM exported)
)
SELECT make_timestamp(1000000 * {{event_second}})::DATE AS event_date,
    count(*) FILTER (kind = 'exported') AS exported_count,
    count(*) FILTER (kind = 'stored') AS stored_count,
    count(*) FILTER (kind = 'matched') AS matched_count,
    count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind = 'surplus') AS surplus_count
FROM tagged
GROUP BY event_date
HAVING event_date IS NOT NULL AND exported_count > 0
