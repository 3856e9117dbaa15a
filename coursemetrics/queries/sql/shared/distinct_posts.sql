SELECT course_id, cmid, discussionid, postid, max(anon_user) AS author, max(parentid) AS parentid
FROM stored_posts WHERE postid IS NOT NULL GROUP BY ALL
