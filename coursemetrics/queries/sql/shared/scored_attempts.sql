-- Distinct scored quiz and H5P attempts, numbered by start per student and activity.
-- uses: stored_rows
SELECT kind, course_id, cmid, anon_user, moment, max(mark) AS score,
    row_number() OVER (PARTITION BY kind, course_id, cmid, anon_user ORDER BY moment) AS try_no
FROM stored_rows
WHERE kind IN ('quiz', 'h5pactivity') AND anon_user IS NOT NULL AND mark IS NOT NULL AND moment > 0
GROUP BY kind, course_id, cmid, anon_user, moment
