-- The column names of every delivered file.
SELECT file_id, place, lower(coalesce(cell_value, '')) AS column_name FROM delivered_cells WHERE record_number = 0
