-- uses: resolve_selection, records, last_records, listed_discussions
WITH owners AS (
    SELECT course_id, @int(record -> 'instance') AS forumid, arg_max(id, first_place) AS cmid
    FROM last_records WHERE endpoint = 'modules' AND id <> 0 AND @text(record -> 'modname') = 'forum'
    GROUP BY ALL
)
SELECT o.course_id, o.cmid, o.forumid, f.name AS forum_name, d.discussionid, p.id AS postid,
    @int(p.record -> 'parent') AS parentid, @code(coalesce(p.userid, @int(p.record -> '$.author.id'))) AS anon_user,
    @int(p.record -> 'timecreated') AS created_unix, @local(created_unix) AS created_at,
    @text(p.record -> 'subject') AS subject
FROM owners o
JOIN resolve_selection s ON s.course_id = o.course_id AND s.cmid = o.cmid AND s.kind = 'forum' AND s.verdict = 'ok'
JOIN last_records f ON f.endpoint = 'forums' AND f.course_id = o.course_id AND f.id = o.forumid
JOIN listed_discussions d ON d.course_id = o.course_id AND d.forumid = o.forumid
JOIN records p ON p.endpoint = 'posts' AND p.course_id = o.course_id AND p.item = d.discussionid
