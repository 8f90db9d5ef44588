SELECT table_name, _id AS record_id, count(*) AS row_count, count(DISTINCT cells::VARCHAR) AS version_count
FROM raw_rows
WHERE _id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
