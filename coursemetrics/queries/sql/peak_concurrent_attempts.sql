WITH spans AS (
    SELECT DISTINCT course_id, cmid, anon_user, started_unix, finished_unix
    FROM stored_quiz_attempts WHERE started_unix > 0 AND finished_unix > started_unix
), steps AS (
    SELECT started_unix AS moment, 1 AS step FROM spans
    UNION ALL SELECT finished_unix, -1 FROM spans
    UNION ALL SELECT DISTINCT started_unix - started_unix % 86400, 0 FROM spans
)
SELECT make_timestamp(moment * 1000000)::DATE AS start_day, @count(step = 1) AS started, max(running)::BIGINT AS peak,
    first(moment ORDER BY running DESC, moment) AS peak_unix
FROM (SELECT *, sum(step) OVER (ORDER BY moment) AS running FROM steps)
GROUP BY ALL HAVING started > 0
