-- uses: records
SELECT course_id, item AS quizid, @code(asked_user) AS anon_user, response_id, id AS attemptid,
    @text(record -> 'state') AS state, @int(record -> 'timestart') AS started_unix,
    @int(record -> 'timefinish') AS finished_unix, @double(record -> 'sumgrades') AS raw_score
FROM records WHERE endpoint = 'quiz attempts'
