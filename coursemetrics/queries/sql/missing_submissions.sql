-- uses: resolve_selection, answers, enrolled, records, last_records
SELECT s.course_id, s.cmid, @code(e.userid) AS anon_user, count(w.place) AS n_records,
    last(@text(w.record -> 'status') ORDER BY w.place) AS last_status, @int(a.record -> 'duedate') AS duedate
FROM resolve_selection s
JOIN answers f ON f.endpoint = 'submissions' AND f.course_id = s.course_id AND f.item = s.instance
JOIN enrolled e ON e.course_id = s.course_id
LEFT JOIN records w ON w.response_id = f.response_id AND w.userid = e.userid
LEFT JOIN last_records a ON a.endpoint = 'assignments' AND a.course_id = s.course_id AND a.id = s.instance
WHERE s.kind = 'assign' AND s.verdict = 'ok'
GROUP BY ALL
HAVING @count(@text(w.record -> 'status') = 'submitted') = 0
