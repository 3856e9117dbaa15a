-- uses: resolve_selection, answers, enrolled, records
WITH contents AS (
    SELECT response_id, bool_or(@text(record -> 'state') = 'finished') AS completed FROM records GROUP BY ALL
)
SELECT s.course_id, s.cmid, count(e.userid) AS enrolled, count(c.response_id) AS attempted,
    count(a.response_id) - count(c.response_id) AS not_attempted, count(e.userid) - count(a.response_id) AS not_fetched,
    @count(c.completed) AS finished, 100 * count(c.response_id) / nullif(count(a.response_id), 0) AS participation_pct
FROM resolve_selection s
LEFT JOIN enrolled e ON e.course_id = s.course_id
LEFT JOIN answers a ON a.endpoint = 'quiz attempts' AND a.course_id = s.course_id AND a.item = s.instance
    AND a.asked_user = e.userid
LEFT JOIN contents c ON c.response_id = a.response_id
WHERE s.kind = 'quiz' AND s.verdict = 'ok' AND s.course_id IN (SELECT course_id FROM answers WHERE endpoint = 'roster')
GROUP BY ALL
