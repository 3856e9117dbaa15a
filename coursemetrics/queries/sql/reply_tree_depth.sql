-- uses: distinct_posts
WITH RECURSIVE links AS (
    SELECT course_id, cmid, discussionid, child.postid AS child, parent.postid
    FROM distinct_posts child JOIN distinct_posts parent USING (course_id, cmid, discussionid)
    WHERE child.parentid = parent.postid AND child.parentid NOT IN (0, child.postid)
), placed AS (
    SELECT course_id, cmid, discussionid, postid, [postid] AS lineage
    FROM distinct_posts
    ANTI JOIN (SELECT course_id, cmid, discussionid, child AS postid FROM links) USING (course_id, cmid, discussionid, postid)
    UNION ALL
    SELECT course_id, cmid, discussionid, child, list_append(lineage, child)
    FROM placed JOIN links USING (course_id, cmid, discussionid, postid)
), sizes AS (
    SELECT course_id, cmid, discussionid, postid, count(*) - 1 AS descendants
    FROM (SELECT course_id, cmid, discussionid, unnest(lineage) AS postid FROM placed) GROUP BY ALL
)
SELECT course_id, cmid, discussionid, postid, lineage[1] AS root_postid, (len(lineage) - 1)::INT AS depth, descendants
FROM distinct_posts
LEFT JOIN placed USING (course_id, cmid, discussionid, postid)
LEFT JOIN sizes USING (course_id, cmid, discussionid, postid)
