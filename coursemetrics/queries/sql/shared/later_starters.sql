-- The examples of predict_dropout.
-- uses: actions
SELECT course_id, anon_user, max(moment - began) < 49 * 86400 AS dropped_out
FROM actions JOIN (SELECT course_id, min(moment) AS began, max(moment) AS ended FROM actions GROUP BY ALL) USING (course_id)
WHERE began >= epoch(DATE '2025-02-01') AND ended - began >= 49 * 86400
GROUP BY ALL HAVING min(moment - began) < 28 * 86400
