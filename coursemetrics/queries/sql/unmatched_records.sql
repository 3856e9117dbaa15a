-- uses: records, enrolled, listed_discussions
SELECT course_id, problem, count(*) AS n_records
FROM (
    SELECT course_id, 'attempt_off_roster' AS problem FROM records r
    WHERE endpoint = 'quiz attempts'
        AND NOT EXISTS (FROM enrolled e WHERE e.course_id = r.course_id AND e.userid = r.asked_user)
    UNION ALL SELECT course_id, 'grade_without_submission' FROM records r
    WHERE endpoint = 'grades' AND NOT EXISTS (
        FROM records s WHERE s.endpoint = 'submissions' AND s.course_id = r.course_id AND s.item = r.assignmentid
            AND s.userid = r.userid AND s.userid <> 0)
    UNION ALL SELECT course_id, 'result_without_attempt'
    FROM (SELECT *, coalesce(nullif(@int(record -> 'attemptid'), 0), id) AS attemptid FROM records) r
    WHERE endpoint = 'h5p results' AND NOT EXISTS (
        FROM records a WHERE a.endpoint = 'h5p attempts' AND a.course_id = r.course_id AND a.item = r.item
            AND a.id IS NOT DISTINCT FROM r.attemptid)
    UNION ALL SELECT course_id, 'post_in_unlisted_discussion' FROM records r
    WHERE endpoint = 'posts'
        AND NOT EXISTS (FROM listed_discussions d WHERE d.course_id = r.course_id AND d.discussionid = r.item)
)
GROUP BY ALL
