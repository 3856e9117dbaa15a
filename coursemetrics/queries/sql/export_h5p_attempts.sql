-- uses: last_listed, records, last_records
WITH results AS (
    SELECT course_id, item, coalesce(nullif(@int(record -> 'attemptid'), 0), id) AS attemptid,
        last(record ORDER BY place) AS result
    FROM records WHERE endpoint = 'h5p results' GROUP BY ALL
), copied AS (
    SELECT s.course_id, s.cmid, s.instance AS h5pactivityid, h.name AS h5p_name, @code(a.userid) AS anon_user,
        a.id AS attemptid,
        coalesce(nullif(@int(a.record -> 'timecreated'), 0), @int(a.record -> 'timestarted')) AS started_unix,
        coalesce(nullif(@int(a.record -> 'timemodified'), 0), @int(a.record -> 'timefinished')) AS finished_unix,
        @double(r.result -> 'score') AS score, @double(r.result -> 'maxscore') AS maxscore
    FROM last_listed s
    JOIN last_records h ON h.endpoint = 'h5p activities' AND h.course_id = s.course_id AND h.id = s.instance
    JOIN records a ON a.endpoint = 'h5p attempts' AND a.course_id = s.course_id AND a.item = s.instance
    LEFT JOIN results r ON r.course_id = s.course_id AND r.item = s.instance AND r.attemptid IS NOT DISTINCT FROM a.id
    WHERE s.kind = 'h5pactivity'
)
SELECT course_id, cmid, h5pactivityid, h5p_name, anon_user, attemptid,
    @local(started_unix) AS timestart, @local(finished_unix) AS timefinish, started_unix, finished_unix,
    finished_unix - started_unix AS duration_seconds, score, maxscore,
    @round3(score / nullif(maxscore, 0) * 100) AS score_pct
FROM copied
