-- uses: arrived_files, file_rows
SELECT course_id, cmid, @whole(cells['assignid']) AS assignid, cells['assign_name'] AS assign_name,
    cells['anon_user'] AS anon_user, @whole(cells['submissionid']) AS submissionid, cells['status'] AS status,
    @whole(cells['submitted_unix']) AS submitted_unix, cells['submitted_at'] AS submitted_at,
    @whole(cells['allowsubmissionsfromdate']) AS allowsubmissionsfromdate, @whole(cells['duedate']) AS duedate,
    @whole(cells['cutoffdate']) AS cutoffdate, @whole(cells['time_to_submit_seconds']) AS time_to_submit_seconds,
    @number(cells['time_to_submit_hours']) AS time_to_submit_hours, cells['grade'] AS grade, 'file' AS source
FROM file_rows f WHERE f.kind = 'assign' AND f.status = 'current'
UNION ALL
SELECT * EXCLUDE (loaded_at), 'stored'
FROM stored_submissions ANTI JOIN (FROM arrived_files WHERE kind = 'assign') USING (course_id, cmid)
