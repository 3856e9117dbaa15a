-- uses: exported_rows
SELECT kind, course_id, cmid, count(*) AS n_rows, count(DISTINCT anon_user) AS students FROM exported_rows GROUP BY ALL
