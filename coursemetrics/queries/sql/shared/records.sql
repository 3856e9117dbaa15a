-- The records of the answers.
-- uses: try_records, answers
SELECT * FROM try_records WHERE response_id IN (SELECT response_id FROM answers)
