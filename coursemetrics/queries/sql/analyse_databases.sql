-- uses: activity_figures
SELECT course_id, cmid, coalesce(first_title, 'Unknown Database') AS database_name, n_rows AS entries
FROM activity_figures WHERE kind = 'data' AND with_files
