-- One row per record of a loadable file.
SELECT file_id, export_id, table_name, record_number,
    max(cell_value) FILTER (column_name = '_id') AS record_id,
    count(*) AS record_cells,
    count(cell_value) FILTER (column_name IS NOT NULL) AS filled_cells
FROM loaded_cells
GROUP BY ALL
