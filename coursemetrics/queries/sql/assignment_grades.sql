-- uses: standing_grades
SELECT course_id, assignmentid AS assignid, @code(userid) AS anon_user, listings, grade, @graded(grade) AS graded_value
FROM standing_grades
