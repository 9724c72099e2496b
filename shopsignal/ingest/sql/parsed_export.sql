-- Every record of the export with its typed cells, and the reason to reject it, if any.
WITH cut AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM export_lines
), named AS (
    SELECT line.file_name, line.line_no, line.line_text, header.cells AS names,
        line.well_quoted AND header.well_quoted AS well_quoted,
        [coalesce(line.cells[list_position(header.cells, name)], '') FOR name IN
         ['event_time', 'event_type', 'product_id', 'category_id', 'user_id', 'user_session', 'price']] AS c
    FROM cut line
    LEFT JOIN cut header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no <> 1 AND line.line_text <> ''
)
SELECT file_name, line_no, line_text,
    c[1] AS event_time,
    c[2] AS event_type,
    CASE WHEN regexp_full_match(c[3], ' *[+-]?\d+ *') THEN try_cast(c[3] AS BIGINT) END AS product_id,
    c[4] AS category_id,
    CASE WHEN regexp_full_match(c[5], ' *[+-]?\d+ *') THEN try_cast(c[5] AS BIGINT) END AS user_id,
    c[6] AS user_session,
    CASE WHEN c[7] = '' THEN 0
         WHEN regexp_full_match(c[7], ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *')
         THEN try_cast(c[7] AS DOUBLE) END AS price,
    CASE WHEN names IS NULL THEN 'no_header'
         WHEN NOT well_quoted THEN 'bad_quoting'
         WHEN c[3] <> '' AND product_id IS NULL THEN 'bad_product_id'
         WHEN c[5] <> '' AND user_id IS NULL THEN 'bad_user_id'
         WHEN price IS NULL THEN 'bad_price' END AS reason
FROM named
