-- uses: tries, try_records
WITH replies AS (
    SELECT response_id, fetched_at, row_number() OVER request AS reply_no, lead(fetched_at) OVER request AS next_at
    FROM tries WHERE endpoint = 'quiz attempts' AND reason IS NULL
    WINDOW request AS (PARTITION BY course_id, item, asked_user ORDER BY fetched_at, response_id)
), sightings AS (
    SELECT *, @text(record -> 'state') AS state, @int(record -> 'timefinish') AS finished_unix,
        @double(record -> 'sumgrades') AS raw_score
    FROM try_records JOIN replies USING (response_id)
    WHERE id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY response_id, id)
), runs AS (
    SELECT *, reply_no - row_number() OVER (
        PARTITION BY course_id, item, asked_user, id, state, finished_unix, raw_score ORDER BY reply_no) AS run
    FROM sightings
)
SELECT course_id, item AS quizid, @code(asked_user) AS anon_user, id AS attemptid,
    row_number() OVER (PARTITION BY course_id, item, asked_user, id ORDER BY min(reply_no))::INT AS version_no,
    state, finished_unix, raw_score, min(fetched_at) AS valid_from, last(next_at ORDER BY reply_no) AS valid_to
FROM runs
GROUP BY course_id, item, asked_user, id, state, finished_unix, raw_score, run
