-- uses: scored_attempts
SELECT q.course_id, q.cmid, q.anon_user, q.moment AS started_unix, q.score AS score_pct,
    count(p.cmid) AS practices_before, first(p.cmid ORDER BY p.moment DESC, p.cmid) AS practice_cmid,
    max(p.moment) AS practice_unix, first(p.score ORDER BY p.moment DESC, p.cmid) AS practice_score_pct
FROM scored_attempts q
LEFT JOIN scored_attempts p
    ON p.kind = 'h5pactivity' AND p.course_id = q.course_id AND p.anon_user = q.anon_user AND p.moment < q.moment
WHERE q.kind = 'quiz' AND q.try_no = 1
GROUP BY ALL
