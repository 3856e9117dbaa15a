SELECT course_id, cmid, count(*) AS attempts, @count(score_pct >= 50) AS n_pass, @count(score_pct < 50) AS n_fail,
    @round1(@share(score_pct >= 50)) AS pass_rate_pct,
    CASE WHEN pass_rate_pct < 70 THEN 'concern' WHEN pass_rate_pct >= 70 THEN 'healthy' END AS band
FROM (
    SELECT * FROM stored_quiz_attempts WHERE attemptid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY course_id, cmid, attemptid ORDER BY loaded_at DESC, score_pct DESC NULLS LAST) = 1
)
GROUP BY course_id, cmid
