-- uses: stored_rows
WITH marks AS (
    SELECT kind, course_id, cmid, anon_user, max(mark) AS best
    FROM stored_rows WHERE anon_user IS NOT NULL AND mark IS NOT NULL GROUP BY ALL
)
SELECT course_id, anon_user, marked, offered, total / offered AS total_pct,
    rank() OVER (PARTITION BY course_id ORDER BY round(total, 6) DESC) AS class_rank,
    100 * cume_dist() OVER (PARTITION BY course_id ORDER BY round(total, 6)) AS class_percentile
FROM (SELECT course_id, anon_user, count(*) AS marked, sum(best) AS total FROM marks GROUP BY ALL)
JOIN (SELECT course_id, count(DISTINCT (kind, cmid)) AS offered FROM marks GROUP BY ALL) USING (course_id)
