-- uses: resolve_selection
SELECT course_id, kind, cmid, verdict FROM resolve_selection WHERE verdict <> 'ok'
