WITH widths AS (SELECT file_id, count(*)::INTEGER AS header_cells FROM delivered_headers GROUP BY file_id)
SELECT file_id, record_number, table_name, header_cells, record_cells::INTEGER AS record_cells, record_id
FROM loaded_records JOIN widths USING (file_id)
WHERE record_cells <> header_cells
