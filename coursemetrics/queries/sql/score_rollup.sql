-- uses: stored_rows
SELECT CASE grouping(course_id, cmid) WHEN 0 THEN 'activity' WHEN 1 THEN 'course' ELSE 'site' END AS grain,
    kind, course_id, cmid, count(*) AS n, count(DISTINCT anon_user) AS students, avg(mark) AS mean_value,
    median(mark) AS median_value, CASE WHEN kind <> 'assign' THEN @share(mark >= 50) END AS pass_rate_pct
FROM stored_rows WHERE mark IS NOT NULL GROUP BY kind, ROLLUP (course_id, cmid)
