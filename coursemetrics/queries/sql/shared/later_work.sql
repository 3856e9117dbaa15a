-- The examples of predict_assignment_grade.
-- uses: dated_work
SELECT * EXCLUDE (moment) FROM dated_work WHERE moment >= epoch(DATE '2025-02-01')
