SELECT course_id, cmid, anon_user, breach, n_attempts
FROM (
    SELECT course_id, cmid, anon_user,
        count(DISTINCT attemptid) FILTER (WHERE started_unix > 0 AND timelimit_seconds > 0
            AND finished_unix - started_unix > timelimit_seconds) AS over_time,
        count(DISTINCT attemptid) FILTER (WHERE started_unix > 0 AND started_unix < timeopen) AS before_open,
        count(DISTINCT attemptid) FILTER (WHERE timeclose > 0 AND finished_unix > timeclose) AS after_close,
        count(DISTINCT attemptid) - max(attempts_allowed) FILTER (WHERE attempts_allowed > 0) AS too_many
    FROM stored_quiz_attempts WHERE anon_user IS NOT NULL AND attemptid IS NOT NULL GROUP BY ALL
) UNPIVOT (n_attempts FOR breach IN (over_time, before_open, after_close, too_many))
WHERE n_attempts >= 1
