SELECT course_id, cmid, count(*) AS handed_in, @count(ungraded) AS waiting, @share(ungraded) AS waiting_pct,
    min(moment) FILTER (WHERE ungraded) AS oldest_waiting_unix
FROM (
    SELECT course_id, cmid, submissionid, count(@graded(grade)) = 0 AS ungraded,
        max(submitted_unix) FILTER (WHERE submitted_unix > 0) AS moment
    FROM stored_submissions WHERE submissionid IS NOT NULL GROUP BY ALL HAVING bool_or(status = 'submitted')
)
GROUP BY ALL
