-- uses: answers, rejections
SELECT course_id,
    CASE WHEN course_id = 0 THEN 'invalid'
         WHEN course_id NOT IN (SELECT course_id FROM answers WHERE endpoint = 'modules') THEN 'rejected'
         WHEN course_id IN (SELECT course_id FROM rejections) THEN 'rejected'
         ELSE 'done' END AS status
FROM course_settings
