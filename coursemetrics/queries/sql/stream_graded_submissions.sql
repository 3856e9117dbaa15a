-- uses: records, standing_grades
SELECT s.course_id, s.item AS assignid, count(*) AS submissions, count(@graded(g.grade)) AS graded,
    avg(@graded(g.grade)) AS mean_grade
FROM records s
LEFT JOIN standing_grades g ON g.course_id = s.course_id AND g.assignmentid = s.item AND g.userid = nullif(s.userid, 0)
WHERE s.endpoint = 'submissions'
GROUP BY ALL
