SELECT course_id, cmid, count(*) AS attempts, count(DISTINCT anon_user) AS unique_students,
    avg(score_pct) AS mean_score_pct, median(score_pct) AS median_score_pct, @share(score_pct >= 50) AS pass_rate_pct,
    max(loaded_at) >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS refreshed
FROM stored_quiz_attempts GROUP BY ALL
