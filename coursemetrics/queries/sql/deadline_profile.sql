SELECT course_id, cmid,
    CASE WHEN delay < -86400 THEN 'early' WHEN delay <= 0 THEN 'last_day'
         WHEN cutoffdate > 0 AND submitted_unix > cutoffdate THEN 'after_cutoff'
         WHEN delay <= 86400 THEN 'day_late' ELSE 'very_late' END AS timing,
    count(*) AS submissions, 100 * count(*) / sum(count(*)) OVER (PARTITION BY course_id, cmid) AS share_pct,
    median(delay) AS median_offset_seconds, avg(@graded(grade)) AS mean_grade
FROM (SELECT *, submitted_unix - duedate AS delay FROM stored_submissions WHERE duedate > 0 AND submitted_unix > 0)
GROUP BY course_id, cmid, timing
