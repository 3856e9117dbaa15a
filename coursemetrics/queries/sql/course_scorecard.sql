-- uses: stored_rows, finding_bands
SELECT course_id, count(DISTINCT (kind, cmid)) AS activities, count(DISTINCT anon_user) AS students, count(*) AS n_rows,
    @share(if(kind = 'quiz', mark >= 50, NULL)) AS quiz_pass_pct,
    @share(if(kind = 'h5pactivity', mark >= 50, NULL)) AS h5p_pass_pct,
    avg(mark) FILTER (WHERE kind = 'assign') AS mean_grade, @share(punctual) AS ontime_pct,
    100 * count(DISTINCT anon_user) FILTER (WHERE kind = 'forum') / nullif(count(DISTINCT anon_user), 0) AS posting_pct,
    (SELECT count(*) FROM finding_bands f
     WHERE f.course_id = s.course_id AND f.rule <> 'mastery' AND f.band IN ('concern', 'low', 'minimal')) AS concerns
FROM stored_rows s GROUP BY course_id
