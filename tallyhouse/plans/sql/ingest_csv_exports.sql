SELECT table_name, record_id, '_id' AS column_name, record_id AS cell_value FROM loaded_records
UNION ALL
SELECT r.table_name, record_id, column_name, cell_value
FROM loaded_records r JOIN loaded_cells USING (file_id, record_number)
WHERE column_name <> '_id' AND cell_value IS NOT NULL
