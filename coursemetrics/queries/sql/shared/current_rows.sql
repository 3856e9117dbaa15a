-- The rows of the current files, in the layout of stored_rows.
-- uses: file_rows, file_cells
SELECT file_id, kind, course_id, cmid, row_no, cells['anon_user'] AS anon_user,
    file_id NOT IN (SELECT file_id FROM file_cells WHERE row_no = 0 AND cell = 'anon_user') AS lacks_users,
    cells[CASE kind WHEN 'h5pactivity' THEN 'h5p' WHEN 'data' THEN 'database' ELSE kind END || '_name'] AS title,
    CASE WHEN kind = 'assign' THEN @graded(cells['grade'])
         WHEN kind IN ('quiz', 'h5pactivity') THEN @number(cells['score_pct']) END AS mark,
    CASE WHEN kind = 'quiz' THEN @number(cells['duration_minutes']) END AS minutes,
    CASE WHEN kind = 'assign' AND @whole(cells['duedate']) > 0
         THEN @whole(cells['submitted_unix']) <= @whole(cells['duedate']) END AS punctual
FROM file_rows WHERE status = 'current'
