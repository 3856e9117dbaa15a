-- uses: stored_rows
SELECT course_id, anon_user, @count(kind = 'quiz') AS quiz_attempts, @count(kind = 'assign') AS submissions,
    @count(kind = 'h5pactivity') AS h5p_attempts, @count(kind = 'forum') AS posts, @count(kind = 'data') AS entries,
    avg(mark) FILTER (WHERE kind = 'quiz') AS mean_quiz_pct, avg(mark) FILTER (WHERE kind = 'h5pactivity') AS mean_h5p_pct,
    avg(mark) FILTER (WHERE kind = 'assign') AS mean_grade, @count(NOT punctual) AS late_submissions,
    min(moment) FILTER (WHERE moment > 0) AS first_unix, max(moment) FILTER (WHERE moment > 0) AS last_unix,
    count(DISTINCT moment // 86400) FILTER (WHERE moment > 0) AS active_days
FROM stored_rows WHERE anon_user IS NOT NULL GROUP BY ALL
