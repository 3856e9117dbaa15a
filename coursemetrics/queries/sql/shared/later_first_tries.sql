-- The examples of predict_quiz_pass.
-- uses: scored_attempts
SELECT course_id, cmid, anon_user, score >= 50 AS passed
FROM scored_attempts WHERE kind = 'quiz' AND try_no = 1 AND moment >= epoch(DATE '2025-02-01')
