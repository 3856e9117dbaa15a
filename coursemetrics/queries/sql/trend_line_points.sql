-- uses: time_score_points, time_score_trend
SELECT course_id, cmid, point_no::INT AS point_no,
    CASE WHEN point_no = 199 THEN hi ELSE lo + point_no * ((hi - lo) / 199) END AS duration_minutes,
    intercept + slope * duration_minutes AS fitted_score_pct
FROM time_score_trend
JOIN (SELECT course_id, cmid, min(duration_minutes) AS lo, max(duration_minutes) AS hi FROM time_score_points GROUP BY ALL)
    USING (course_id, cmid), range(200) AS numbers(point_no)
WHERE lo < hi
