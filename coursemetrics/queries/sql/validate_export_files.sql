-- uses: arrived_files, file_cells, file_rows
WITH layouts AS (
    SELECT kind, list(column_name) AS expected, list(column_name) FILTER (WHERE column_type = 'BIGINT') AS wholes,
        coalesce(list(column_name) FILTER (WHERE column_type = 'DOUBLE'), []) AS numbers
    FROM (
        SELECT 'quiz' AS kind, * FROM (DESCRIBE stored_quiz_attempts)
        UNION ALL SELECT 'assign', * FROM (DESCRIBE stored_submissions)
        UNION ALL SELECT 'h5pactivity', * FROM (DESCRIBE stored_h5p_attempts)
        UNION ALL SELECT 'forum', * FROM (DESCRIBE stored_posts)
        UNION ALL SELECT 'data', * FROM (DESCRIBE stored_entries)
    ) WHERE column_name <> 'loaded_at' GROUP BY ALL
), headers AS (
    SELECT file_id, list(cell) AS header FROM file_cells WHERE row_no = 0 GROUP BY ALL
), mistyped AS (
    SELECT file_id, count(*) AS n
    FROM (SELECT file_id, kind, unnest(map_keys(cells)) AS heading, unnest(map_values(cells)) AS cell FROM file_rows)
    JOIN layouts USING (kind)
    WHERE heading IN wholes AND @whole(cell) IS NULL OR heading IN numbers AND @number(cell) IS NULL
    GROUP BY ALL
), checks AS (
    SELECT f.file_id, expected, coalesce(header, []) AS found, count(row_no) AS n_rows,
        @count(n_cells < len(header)) AS short_rows, coalesce(any_value(m.n), 0) AS bad_cells,
        @count(@whole(cells['cmid']) <> f.cmid) AS foreign_rows
    FROM arrived_files f
    JOIN layouts USING (kind)
    LEFT JOIN headers h ON h.file_id = f.file_id
    LEFT JOIN mistyped m ON m.file_id = f.file_id
    LEFT JOIN file_rows r ON r.file_id = f.file_id
    GROUP BY ALL
)
SELECT file_id, course_id, file_name, status, kind, cmid, n_rows,
    array_to_string(list_sort([name FOR name IN expected IF name NOT IN found]), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct([name FOR name IN found IF name NOT IN expected])), ',') AS extra_columns,
    short_rows, bad_cells, foreign_rows
FROM arrived_files LEFT JOIN checks USING (file_id)
