-- uses: resolve_selection, enrolled, records, last_records, rejections
WITH copied AS (
    SELECT s.course_id, s.cmid, s.instance AS quizid, coalesce(nullif(q.name, ''), s.module_name) AS quiz_name,
        @code(e.userid) AS anon_user, a.id AS attemptid, @int(a.record -> 'attempt') AS attempt_no,
        @text(a.record -> 'state') AS state, @int(a.record -> 'timestart') AS started_unix,
        @int(a.record -> 'timefinish') AS finished_unix, @double(a.record -> 'sumgrades') AS raw_score,
        @double(q.record -> 'sumgrades') AS raw_max, @double(q.record -> 'grade') AS scaled_max,
        @int(q.record -> 'timeopen') AS timeopen, @int(q.record -> 'timeclose') AS timeclose,
        @int(q.record -> 'timelimit') AS timelimit_seconds, @int(q.record -> 'attempts') AS attempts_allowed
    FROM resolve_selection s
    JOIN enrolled e ON e.course_id = s.course_id
    JOIN records a ON a.endpoint = 'quiz attempts' AND a.course_id = s.course_id AND a.item = s.instance
        AND a.asked_user = e.userid
    LEFT JOIN last_records q ON q.endpoint = 'quizzes' AND q.course_id = s.course_id AND q.id = s.instance
    ANTI JOIN rejections r ON r.course_id = s.course_id AND r.kind = s.kind
    WHERE s.kind = 'quiz' AND s.verdict = 'ok'
)
SELECT course_id, cmid, quizid, quiz_name, anon_user, attemptid, attempt_no, state,
    @local(started_unix) AS timestart, @local(finished_unix) AS timefinish, started_unix, finished_unix,
    finished_unix - started_unix AS duration_seconds, @round3((finished_unix - started_unix) / 60) AS duration_minutes,
    raw_score, raw_max, scaled_max, @round3(raw_score / nullif(raw_max, 0) * 100) AS score_pct,
    @round3(raw_score / nullif(raw_max, 0) * nullif(scaled_max, 0)) AS scaled_grade,
    timeopen, timeclose, timelimit_seconds, attempts_allowed
FROM copied
