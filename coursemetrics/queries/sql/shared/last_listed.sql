-- Per selected instance other than 0, the cmid that the settings list last.
-- uses: resolve_selection
SELECT course_id, kind, instance, arg_max(cmid, list_position) AS cmid
FROM resolve_selection WHERE verdict = 'ok' AND instance <> 0
GROUP BY ALL
