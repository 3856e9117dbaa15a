-- uses: time_score_points
SELECT course_id, cmid, pairs,
    CASE WHEN count(DISTINCT duration_minutes) > 1 AND count(DISTINCT score_pct) > 1
        THEN @round2(corr(score_pct, duration_minutes)) END AS r,
    CASE WHEN count(DISTINCT duration_minutes) > 1 THEN regr_slope(score_pct, duration_minutes) END AS slope,
    CASE WHEN count(DISTINCT duration_minutes) > 1 THEN regr_intercept(score_pct, duration_minutes) END AS intercept
FROM time_score_points GROUP BY ALL
