-- Each student's work on each assignment, dated by its first submission.
SELECT course_id, cmid, anon_user, min(submitted_unix) AS moment, max(@graded(grade)) AS actual_grade
FROM stored_submissions WHERE anon_user IS NOT NULL AND submitted_unix > 0 GROUP BY ALL
