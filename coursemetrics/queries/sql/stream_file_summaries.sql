-- uses: arrived_files, current_rows
SELECT f.kind, f.course_id, f.cmid, f.file_id, count(row_no) AS n_rows, count(DISTINCT anon_user) AS students,
    count(mark) AS n_values, avg(mark) AS mean_value, median(mark) AS median_value
FROM arrived_files f LEFT JOIN current_rows r ON r.file_id = f.file_id
WHERE f.status = 'current'
GROUP BY ALL
