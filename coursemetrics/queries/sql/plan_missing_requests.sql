-- uses: resolve_selection, records, enrolled, listed_discussions, endpoints, tries
WITH usable AS (
    SELECT * FROM resolve_selection WHERE verdict = 'ok' AND instance <> 0
), needed AS (
    SELECT course_id, 'modules' AS endpoint, NULL::BIGINT AS item, NULL::BIGINT AS asked_user
    FROM course_settings WHERE course_id <> 0
    UNION SELECT course_id, unnest(CASE
        WHEN kind = 'quiz' THEN ['quizzes', 'roster']
        WHEN kind = 'assign' THEN ['assignments']
        WHEN kind = 'forum' THEN ['forums']
        WHEN kind = 'h5pactivity' AND verdict = 'ok' THEN ['h5p activities']
        WHEN kind = 'data' AND verdict = 'ok' THEN ['databases'] END), NULL, NULL
    FROM resolve_selection
    UNION SELECT course_id, 'grades', NULL, NULL FROM resolve_selection
    WHERE kind = 'assign' AND course_id IN (SELECT course_id FROM records WHERE endpoint = 'assignments')
    UNION SELECT course_id, unnest(CASE kind
        WHEN 'assign' THEN ['submissions']
        WHEN 'h5pactivity' THEN ['h5p attempts', 'h5p results']
        WHEN 'data' THEN ['entries']
        WHEN 'forum' THEN ['discussions'] END), instance, NULL
    FROM usable
    UNION SELECT course_id, 'quiz attempts', instance, userid
    FROM usable JOIN enrolled USING (course_id) WHERE kind = 'quiz'
    UNION SELECT course_id, 'posts', discussionid, NULL
    FROM usable JOIN listed_discussions USING (course_id)
    WHERE kind = 'forum' AND forumid = instance AND discussionid IS NOT NULL
)
SELECT n.course_id, e.wsfunction,
    concat_ws('&', e.item_parameter || '=' || n.item, 'userid=' || n.asked_user) AS id_params,
    count(t.response_id) AS failed_tries
FROM needed n
JOIN endpoints e ON e.endpoint = n.endpoint
LEFT JOIN tries t ON t.course_id = n.course_id AND t.endpoint = n.endpoint
    AND t.item IS NOT DISTINCT FROM n.item AND t.asked_user IS NOT DISTINCT FROM n.asked_user
GROUP BY ALL
HAVING count(t.response_id) = count(t.reason)
