-- One row per row of every activity file, with its non-empty cells by column name.
-- uses: arrived_files, file_cells
WITH headers AS (
    SELECT file_id, cell AS heading, min(cell_no) AS cell_no FROM file_cells WHERE row_no = 0 GROUP BY ALL
)
SELECT file_id, kind, course_id, cmid, status, row_no, count(*) AS n_cells,
    map_from_entries(list((heading, cell)) FILTER (WHERE heading IS NOT NULL AND cell <> '')) AS cells
FROM file_cells JOIN arrived_files USING (file_id) LEFT JOIN headers USING (file_id, cell_no)
WHERE row_no > 0
GROUP BY ALL
