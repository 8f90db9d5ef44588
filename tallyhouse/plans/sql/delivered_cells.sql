-- Every cell of every delivered file. Record 0 is the header, and positions start at 1.
WITH tokenized AS (
    SELECT file_id, regexp_extract_all(content || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
    FROM export_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM tokenized
), outside_blank_lines AS (
    SELECT *, coalesce(ends_with(lag(token) OVER (PARTITION BY file_id ORDER BY n), chr(10)), true) AS opens_record
    FROM tokens
    QUALIFY NOT (opens_record AND regexp_full_match(token, '\r?\n'))
), cells AS (
    SELECT file_id, n, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        count(*) FILTER (opens_record) OVER (PARTITION BY file_id ORDER BY n) - 1 AS record_number
    FROM outside_blank_lines
)
SELECT file_id, record_number, row_number() OVER (PARTITION BY file_id, record_number ORDER BY n) AS place,
    nullif(if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written), '') AS cell_value
FROM cells
