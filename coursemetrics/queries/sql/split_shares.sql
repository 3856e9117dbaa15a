-- uses: outcomes
SELECT kind, course_id, cmid, label, @count(favourable = side) AS n, @round1(@share(favourable = side)) AS pct
FROM outcomes
JOIN (VALUES ('quiz', true, 'pass'), ('quiz', false, 'fail'), ('h5pactivity', true, 'pass'), ('h5pactivity', false, 'fail'),
    ('assign', true, 'on_time'), ('assign', false, 'late'), ('forum', true, 'active'), ('forum', false, 'single')
) AS sides(kind, side, label) USING (kind)
GROUP BY ALL
