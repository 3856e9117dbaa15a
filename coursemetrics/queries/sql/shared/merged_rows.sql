-- Each activity's rows: those of its current file or, without one, the stored ones.
-- uses: arrived_files, current_rows, stored_rows
SELECT *, 'file' AS source FROM current_rows
UNION ALL BY NAME
SELECT *, 'stored' AS source, false AS lacks_users FROM stored_rows ANTI JOIN arrived_files USING (kind, course_id, cmid)
