SELECT course_id,
    row_number() OVER (PARTITION BY course_id ORDER BY pass_rate_pct, scored DESC, cmid)::INT AS place,
    cmid, scored, pass_rate_pct, course_pass_rate_pct
FROM (
    SELECT course_id, cmid, count(score_pct) AS scored, @share(score_pct >= 50) AS pass_rate_pct
    FROM stored_quiz_attempts GROUP BY ALL HAVING scored >= 5
)
JOIN (SELECT course_id, @share(score_pct >= 50) AS course_pass_rate_pct FROM stored_quiz_attempts GROUP BY ALL)
    USING (course_id)
QUALIFY place <= 3
