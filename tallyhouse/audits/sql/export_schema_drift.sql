-- The expected columns are those of the raw tables themselves.
WITH listed AS (
    SELECT catalogue.table_name, column_name
    FROM source_catalogue catalogue JOIN information_schema.columns raw ON raw.table_name = source_name
), seen AS (
    SELECT * FROM loadable_files JOIN delivered_headers USING (file_id)
), files AS (
    SELECT table_name, count(*) AS all_files FROM loadable_files GROUP BY table_name
)
SELECT table_name, column_name, count(listed.column_name) > 0 AS expected, count(file_id) AS files_with,
    coalesce(max(all_files), 0) - count(file_id) AS files_without,
    min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM listed FULL JOIN seen USING (table_name, column_name) LEFT JOIN files USING (table_name)
GROUP BY ALL
