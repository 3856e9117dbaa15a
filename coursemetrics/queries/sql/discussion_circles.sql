-- uses: distinct_posts
WITH RECURSIVE replies AS (
    SELECT DISTINCT course_id, child.author AS anon_user, parent.author AS partner
    FROM distinct_posts child JOIN distinct_posts parent USING (course_id, cmid, discussionid)
    WHERE child.parentid = parent.postid AND child.author <> parent.author
), mutual AS (
    SELECT * FROM replies
    SEMI JOIN (SELECT course_id, partner AS anon_user, anon_user AS partner FROM replies) USING (course_id, anon_user, partner)
), reach AS (
    SELECT DISTINCT course_id, author AS origin, author AS anon_user FROM distinct_posts WHERE author IS NOT NULL
    UNION
    SELECT course_id, origin, partner FROM reach JOIN mutual USING (course_id, anon_user)
)
SELECT course_id, origin AS anon_user,
    (SELECT count(*) FROM mutual m WHERE m.course_id = r.course_id AND m.anon_user = r.origin) AS partners,
    min(r.anon_user) AS circle_id, count(*) AS circle_size
FROM reach r GROUP BY course_id, origin
