-- The cells of the records of loadable files, each under its header name. Surplus cells have none.
SELECT file_id, export_id, table_name, record_number, column_name, cell_value
FROM loadable_files JOIN delivered_cells USING (file_id) LEFT JOIN delivered_headers USING (file_id, place)
WHERE record_number > 0
