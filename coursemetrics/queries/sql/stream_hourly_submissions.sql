SELECT course_id, submitted_unix - submitted_unix % 3600 AS hour_unix, count(*) AS submissions, @count(late) AS overdue
FROM (
    SELECT course_id, cmid, submissionid, submitted_unix, bool_or(duedate > 0 AND submitted_unix > duedate) AS late
    FROM stored_submissions WHERE submissionid IS NOT NULL AND submitted_unix > 0 GROUP BY ALL
)
GROUP BY ALL
