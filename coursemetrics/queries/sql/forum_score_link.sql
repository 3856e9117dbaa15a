WITH levels AS (
    SELECT course_id, anon_user, avg(best) AS mean_best
    FROM (SELECT course_id, cmid, anon_user, max(score_pct) AS best FROM stored_quiz_attempts GROUP BY ALL)
    WHERE anon_user IS NOT NULL AND best IS NOT NULL GROUP BY ALL
)
SELECT course_id, CASE coalesce(posts, 0) WHEN 0 THEN 'silent' WHEN 1 THEN 'single' ELSE 'active' END AS engagement,
    count(*) AS students, avg(coalesce(posts, 0)) AS mean_posts, avg(mean_best) AS mean_level,
    median(mean_best) AS median_level
FROM levels
LEFT JOIN (SELECT course_id, anon_user, count(DISTINCT postid) AS posts FROM stored_posts GROUP BY ALL)
    USING (course_id, anon_user)
GROUP BY ALL
