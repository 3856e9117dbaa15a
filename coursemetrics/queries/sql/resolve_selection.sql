-- uses: module_catalogue, answers
WITH lists AS (
    SELECT course_id, unnest(['quiz', 'assign', 'forum', 'h5pactivity', 'data']) AS kind,
        unnest([quiz_cmids, assign_cmids, forum_cmids, h5p_cmids, data_cmids]) AS typed
    FROM course_settings WHERE course_id <> 0
), tokens AS (
    SELECT course_id, kind, generate_subscripts(string_split(typed, ','), 1) AS place,
        trim(unnest(string_split(typed, ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS token
    FROM lists
), kept AS (
    SELECT course_id, kind, TRY_CAST(token AS BIGINT) AS cmid,
        row_number() OVER (PARTITION BY course_id, kind ORDER BY place) AS place
    FROM tokens WHERE regexp_full_match(token, '\d+') AND TRY_CAST(token AS BIGINT) IS NOT NULL
)
SELECT course_id, kind, cmid, list_position,
    CASE WHEN course_id NOT IN (SELECT course_id FROM answers WHERE endpoint = 'modules') THEN 'no_catalogue'
         WHEN listings IS NULL THEN 'unknown'
         WHEN modname IS DISTINCT FROM kind THEN 'wrong_kind'
         ELSE 'ok' END AS verdict,
    CASE WHEN modname = kind THEN instance END AS instance,
    CASE WHEN modname = kind THEN module_name END AS module_name
FROM (SELECT course_id, kind, cmid, max(place)::INT AS list_position FROM kept GROUP BY ALL)
LEFT JOIN module_catalogue USING (course_id, cmid)
