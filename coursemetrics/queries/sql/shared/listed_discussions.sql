-- uses: records
SELECT course_id, item AS forumid, coalesce(nullif(@int(record -> 'discussion'), 0), id) AS discussionid
FROM records WHERE endpoint = 'discussions'
