SELECT course_id, cmid, submissionid, anon_user, status, submitted_unix, grade, loaded_at
FROM stored_submissions
WHERE submissionid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY course_id, cmid, submissionid
    ORDER BY loaded_at DESC, submitted_unix DESC NULLS LAST, status DESC NULLS LAST, grade DESC NULLS LAST,
        anon_user DESC NULLS LAST) = 1
