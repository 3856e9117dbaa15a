SELECT course_id, cmid, anon_user, count(postid) AS posts FROM stored_posts WHERE anon_user IS NOT NULL GROUP BY ALL
