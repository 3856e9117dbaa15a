-- What a first export logs about each course, in no order.
-- uses: export_run, resolve_selection, exported_rows
SELECT course_id, unnest(['started', if(status = 'done', 'completed', status)]) AS event,
    NULL::VARCHAR AS kind, NULL::BIGINT AS cmid, NULL::BIGINT AS n
FROM export_run
UNION ALL
SELECT * FROM (
    SELECT course_id, 'modules_found', NULL, NULL, modules FROM export_run
    UNION ALL
    SELECT course_id, 'kind_skipped', kind, NULL, NULL
    FROM (SELECT course_id, unnest(['quiz', 'assign', 'h5pactivity', 'forum', 'data']) AS kind FROM export_run)
    ANTI JOIN resolve_selection USING (course_id, kind)
    UNION ALL
    SELECT course_id, 'cmid_skipped', kind, cmid, NULL FROM resolve_selection WHERE verdict <> 'ok'
    UNION ALL
    SELECT course_id, 'saved', kind, cmid, count(*) FROM exported_rows GROUP BY course_id, kind, cmid
)
WHERE course_id IN (SELECT course_id FROM export_run WHERE status = 'done')
