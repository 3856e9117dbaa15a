-- uses: arrived_files, read_quiz_files
WITH incoming AS (
    SELECT course_id, cmid, attemptid, true AS is_new, state AS new_state, score_pct AS new_score_pct
    FROM read_quiz_files WHERE attemptid IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY course_id, cmid, attemptid)
), kept AS (
    SELECT course_id, cmid, attemptid, true AS is_old, state AS old_state, score_pct AS old_score_pct
    FROM stored_quiz_attempts SEMI JOIN (FROM arrived_files WHERE kind = 'quiz') USING (course_id, cmid)
    WHERE attemptid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course_id, cmid, attemptid
        ORDER BY loaded_at DESC, score_pct DESC NULLS LAST, state DESC NULLS LAST) = 1
)
SELECT course_id, cmid, attemptid,
    CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_state, new_state, old_score_pct, new_score_pct
FROM kept FULL JOIN incoming USING (course_id, cmid, attemptid)
WHERE is_old IS DISTINCT FROM is_new OR old_state IS DISTINCT FROM new_state
    OR old_score_pct IS DISTINCT FROM new_score_pct
