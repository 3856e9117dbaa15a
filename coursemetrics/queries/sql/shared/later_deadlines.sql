-- The examples of predict_late_submission.
SELECT course_id, cmid, anon_user, min(submitted_unix) > max(duedate) AS is_late
FROM stored_submissions WHERE anon_user IS NOT NULL AND submitted_unix > 0 AND duedate > 0
GROUP BY ALL HAVING max(duedate) >= epoch(DATE '2025-02-01')
