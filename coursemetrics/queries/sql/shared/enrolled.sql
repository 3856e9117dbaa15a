-- uses: records
SELECT DISTINCT course_id, id AS userid FROM records WHERE endpoint = 'roster' AND id IS NOT NULL
