-- uses: stored_rows
WITH versions AS (
    SELECT 'quiz' AS kind, course_id, cmid, attemptid AS id, n
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM stored_quiz_attempts GROUP BY ALL)
    UNION ALL SELECT 'assign', course_id, cmid, submissionid, n
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM stored_submissions GROUP BY ALL)
    UNION ALL SELECT 'h5pactivity', course_id, cmid, attemptid, n
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM stored_h5p_attempts GROUP BY ALL)
    UNION ALL SELECT 'forum', course_id, cmid, postid, n
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM stored_posts GROUP BY ALL)
    UNION ALL SELECT 'data', course_id, cmid, entryid, n
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM stored_entries GROUP BY ALL)
), by_id AS (
    SELECT kind, course_id, sum(copies - variants)::BIGINT AS repeated_rows,
        @count(id IS NOT NULL AND variants > 1) AS conflicting_ids,
        coalesce(sum(copies) FILTER (WHERE id IS NULL), 0)::BIGINT AS missing_id
    FROM (SELECT kind, course_id, cmid, id, count(*) AS variants, sum(n) AS copies FROM versions GROUP BY ALL)
    GROUP BY ALL
)
SELECT kind, course_id, count(*) AS n_rows, repeated_rows, conflicting_ids, missing_id,
    @count(anon_user IS NULL) AS missing_user, @count(coalesce(moment, 0) <= 0) AS missing_time,
    @count(moment > 0 AND epoch_us(loaded_at) - moment * 1000000 > 172800000000) AS late_rows
FROM stored_rows JOIN by_id USING (kind, course_id) GROUP BY ALL
