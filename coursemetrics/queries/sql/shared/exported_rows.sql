-- The rows of all kinds that a whole export writes.
-- uses: export_quiz_attempts, export_assignment_submissions, export_h5p_attempts, export_forum_posts
-- uses: export_database_entries, course_statuses
SELECT * FROM (
    SELECT 'quiz' AS kind, * FROM export_quiz_attempts
    UNION ALL BY NAME SELECT 'assign' AS kind, * FROM export_assignment_submissions
    UNION ALL BY NAME SELECT 'h5pactivity' AS kind, * FROM export_h5p_attempts
    UNION ALL BY NAME SELECT 'forum' AS kind, * FROM export_forum_posts
    UNION ALL BY NAME SELECT 'data' AS kind, * FROM export_database_entries
) WHERE course_id IN (SELECT course_id FROM course_statuses WHERE status = 'done')
