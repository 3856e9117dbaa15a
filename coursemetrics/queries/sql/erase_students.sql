-- uses: stored_rows
SELECT kind, course_id, count(*) AS rows_before, count(code) AS rows_erased, @count(code IS NULL) AS rows_after,
    count(DISTINCT code) AS students_erased
FROM stored_rows LEFT JOIN (SELECT DISTINCT @code(userid) AS code FROM erasure_requests) ON code = anon_user
GROUP BY ALL
