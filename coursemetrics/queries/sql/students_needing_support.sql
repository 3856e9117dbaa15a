-- uses: stored_rows
SELECT *, (if(pass_rate_pct < 50, 1, 0) + if(mean_grade < 50, 1, 0) + if(ontime_pct < 60, 1, 0))::INT AS signs
FROM (
    SELECT course_id, anon_user, @share(if(kind = 'quiz', mark >= 50, NULL)) AS pass_rate_pct,
        avg(mark) FILTER (WHERE kind = 'assign') AS mean_grade, @share(punctual) AS ontime_pct
    FROM stored_rows WHERE anon_user IS NOT NULL GROUP BY ALL
)
WHERE signs >= 2
