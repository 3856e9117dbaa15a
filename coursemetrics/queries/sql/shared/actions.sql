-- uses: stored_rows
SELECT DISTINCT kind, course_id, cmid, anon_user, moment FROM stored_rows WHERE anon_user IS NOT NULL AND moment > 0
