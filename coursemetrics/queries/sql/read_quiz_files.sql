-- uses: file_rows
SELECT course_id, cmid, row_no, @whole(cells['quizid']) AS quizid, cells['quiz_name'] AS quiz_name,
    cells['anon_user'] AS anon_user, @whole(cells['attemptid']) AS attemptid, @whole(cells['attempt_no']) AS attempt_no,
    cells['state'] AS state, cells['timestart'] AS timestart, cells['timefinish'] AS timefinish,
    @whole(cells['started_unix']) AS started_unix, @whole(cells['finished_unix']) AS finished_unix,
    @whole(cells['duration_seconds']) AS duration_seconds, @number(cells['duration_minutes']) AS duration_minutes,
    @number(cells['raw_score']) AS raw_score, @number(cells['raw_max']) AS raw_max,
    @number(cells['scaled_max']) AS scaled_max, @number(cells['score_pct']) AS score_pct,
    @number(cells['scaled_grade']) AS scaled_grade, @whole(cells['timeopen']) AS timeopen,
    @whole(cells['timeclose']) AS timeclose, @whole(cells['timelimit_seconds']) AS timelimit_seconds,
    @whole(cells['attempts_allowed']) AS attempts_allowed
FROM file_rows WHERE kind = 'quiz' AND status = 'current'
