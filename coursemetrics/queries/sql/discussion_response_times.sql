WITH opened AS (
    SELECT *, first(anon_user) OVER thread AS opener, first(created_unix) OVER thread AS opened_unix
    FROM stored_posts WHERE anon_user IS NOT NULL AND created_unix > 0
    WINDOW thread AS (PARTITION BY course_id, cmid, discussionid ORDER BY created_unix, anon_user)
), waits AS (
    SELECT course_id, cmid, discussionid, min(created_unix - opened_unix) FILTER (WHERE anon_user <> opener) AS wait
    FROM opened GROUP BY ALL
)
SELECT course_id, cmid, count(*) AS discussions, @count(wait IS NULL) AS unanswered, @count(wait <= 86400) AS within_day,
    median(wait) AS median_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
