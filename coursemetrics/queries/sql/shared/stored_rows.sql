-- The five stored tables in one layout.
SELECT 'quiz' AS kind, course_id, cmid, anon_user, loaded_at, quiz_name AS title, started_unix AS moment,
    score_pct AS mark, duration_minutes AS minutes
FROM stored_quiz_attempts
UNION ALL BY NAME
SELECT 'assign' AS kind, course_id, cmid, anon_user, loaded_at, assign_name AS title, submitted_unix AS moment,
    @graded(grade) AS mark, CASE WHEN duedate > 0 THEN submitted_unix <= duedate END AS punctual
FROM stored_submissions
UNION ALL BY NAME
SELECT 'h5pactivity' AS kind, course_id, cmid, anon_user, loaded_at, h5p_name AS title, started_unix AS moment,
    score_pct AS mark
FROM stored_h5p_attempts
UNION ALL BY NAME
SELECT 'forum' AS kind, course_id, cmid, anon_user, loaded_at, forum_name AS title, created_unix AS moment, subject
FROM stored_posts
UNION ALL BY NAME
SELECT 'data' AS kind, course_id, cmid, anon_user, loaded_at, database_name AS title, created_unix AS moment
FROM stored_entries
