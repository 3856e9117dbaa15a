WITH taken AS (
    SELECT course_id, cmid, anon_user, score_pct, started_unix, finished_unix FROM stored_quiz_attempts
    WHERE anon_user IS NOT NULL AND score_pct IS NOT NULL AND started_unix > 0 AND finished_unix > 0
), quizzes AS (
    SELECT anon_user, list(DISTINCT course_id || '/' || cmid) AS took FROM taken GROUP BY ALL
), pairs AS (
    SELECT a.anon_user AS user_a, b.anon_user AS user_b, count(DISTINCT (course_id, cmid)) AS matched_quizzes
    FROM taken a JOIN taken b USING (course_id, cmid, score_pct)
    WHERE a.anon_user < b.anon_user
        AND abs(a.started_unix - b.started_unix) <= 60 AND abs(a.finished_unix - b.finished_unix) <= 60
    GROUP BY ALL HAVING matched_quizzes >= 2
)
SELECT pairs.*, len(list_intersect(a.took, b.took)) AS shared_quizzes
FROM pairs JOIN quizzes a ON a.anon_user = user_a JOIN quizzes b ON b.anon_user = user_b
