-- uses: resolve_selection, records, last_records, standing_grades, rejections
WITH copied AS (
    SELECT s.course_id, s.cmid, s.instance AS assignid, s.module_name AS assign_name, @code(w.userid) AS anon_user,
        w.id AS submissionid, @text(w.record -> 'status') AS status,
        coalesce(nullif(@int(w.record -> 'timemodified'), 0), @int(w.record -> 'timecreated')) AS submitted_unix,
        @int(a.record -> 'allowsubmissionsfromdate') AS allowsubmissionsfromdate,
        @int(a.record -> 'duedate') AS duedate, @int(a.record -> 'cutoffdate') AS cutoffdate, g.grade
    FROM resolve_selection s
    JOIN records w ON w.endpoint = 'submissions' AND w.course_id = s.course_id AND w.item = s.instance
    LEFT JOIN last_records a ON a.endpoint = 'assignments' AND a.course_id = s.course_id AND a.id = s.instance
    LEFT JOIN standing_grades g ON g.course_id = s.course_id AND g.assignmentid = s.instance
        AND g.userid = nullif(w.userid, 0)
    ANTI JOIN rejections r ON r.course_id = s.course_id AND r.kind = s.kind
    WHERE s.kind = 'assign' AND s.verdict = 'ok'
)
SELECT course_id, cmid, assignid, assign_name, anon_user, submissionid, status, submitted_unix,
    @local(submitted_unix) AS submitted_at, allowsubmissionsfromdate, duedate, cutoffdate,
    nullif(submitted_unix, 0) - nullif(allowsubmissionsfromdate, 0) AS time_to_submit_seconds,
    @round3(time_to_submit_seconds / 3600) AS time_to_submit_hours, grade
FROM copied
