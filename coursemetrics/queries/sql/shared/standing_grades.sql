-- uses: records
SELECT course_id, assignmentid, userid, count(*) AS listings, last(@text(record -> 'grade') ORDER BY place) AS grade
FROM records
WHERE endpoint = 'grades' AND assignmentid IS NOT NULL AND userid IS NOT NULL
GROUP BY ALL
