-- uses: actions
SELECT course_id, anon_user, last_unix, last_kind, (clock - last_unix) // 86400 AS silent_days
FROM (
    SELECT course_id, anon_user, max(moment) AS last_unix, first(kind ORDER BY moment DESC, kind) AS last_kind,
        max(max(moment)) OVER (PARTITION BY course_id) AS clock
    FROM actions GROUP BY course_id, anon_user
)
WHERE clock - last_unix > 1814400
