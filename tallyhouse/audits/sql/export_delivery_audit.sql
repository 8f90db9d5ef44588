WITH paths AS (
    SELECT export_id, folder_name, file_name FROM export_files
    UNION
    SELECT unnest((SELECT list(DISTINCT export_id) FROM export_files)), folder_name, file_name FROM source_catalogue
), sizes AS (
    SELECT file_id, max(record_number) AS records FROM delivered_cells GROUP BY file_id
)
SELECT export_id, folder_name, file_name, table_name,
    CASE
        WHEN file_id IS NULL THEN 'MISSING'
        WHEN table_name IS NULL THEN 'UNEXPECTED'
        WHEN records IS NULL THEN 'EMPTY'
        WHEN file_id NOT IN (SELECT file_id FROM loadable_files) THEN 'BAD_HEADER'
        ELSE 'OK'
    END AS file_state,
    if(file_id IN (SELECT file_id FROM loadable_files), records, NULL) AS record_count
FROM paths
LEFT JOIN export_files USING (export_id, folder_name, file_name)
LEFT JOIN source_catalogue USING (folder_name, file_name)
LEFT JOIN sizes USING (file_id)
