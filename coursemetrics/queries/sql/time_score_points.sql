SELECT course_id, cmid, duration_minutes, score_pct, count(*) OVER (PARTITION BY course_id, cmid) AS pairs
FROM stored_quiz_attempts
WHERE duration_minutes IS NOT NULL AND score_pct IS NOT NULL
QUALIFY pairs >= 3
