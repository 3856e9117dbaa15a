-- uses: scored_attempts
SELECT course_id, cmid, count(*) AS students, @count(first_pass = 1) AS passed_first, count(first_pass) AS passed_ever,
    100 * passed_first / students AS first_rate_pct, 100 * passed_ever / students AS ever_rate_pct,
    avg(first_pass) AS mean_tries_to_pass
FROM (
    SELECT course_id, cmid, anon_user, min(try_no) FILTER (WHERE score >= 50) AS first_pass
    FROM scored_attempts WHERE kind = 'quiz' GROUP BY ALL
)
GROUP BY course_id, cmid
