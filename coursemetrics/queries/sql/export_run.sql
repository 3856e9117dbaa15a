-- uses: course_statuses, exported_rows, module_catalogue
SELECT c.course_id, c.status,
    (SELECT count(*) FROM module_catalogue m WHERE m.course_id = c.course_id AND c.status = 'done') AS modules,
    @count(kind = 'quiz') AS quiz_rows, @count(kind = 'assign') AS submission_rows,
    @count(kind = 'h5pactivity') AS h5p_rows, @count(kind = 'forum') AS post_rows, @count(kind = 'data') AS entry_rows,
    count(DISTINCT kind || cmid) AS activity_files
FROM course_statuses c LEFT JOIN exported_rows e ON e.course_id = c.course_id
GROUP BY c.course_id, c.status
