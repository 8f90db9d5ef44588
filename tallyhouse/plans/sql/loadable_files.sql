-- The catalogued files with a header that repeats no name.
SELECT file_id, export_id, table_name, make_timestamp(epoch_us(delivered_at)) AS delivered_at
FROM export_files JOIN source_catalogue USING (folder_name, file_name)
WHERE file_id IN (SELECT file_id FROM delivered_headers GROUP BY file_id HAVING count(*) = count(DISTINCT column_name))
