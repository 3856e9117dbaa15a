-- The band of every rule for every stored activity; the findings' sentences are not stated in SQL.
-- uses: stored_rows, outcomes, time_score_trend
WITH figures AS (
    SELECT * FROM (
        SELECT kind, course_id, cmid, round_even(@mean(mark) * 10, 0) / 10 AS mean_mark,
            round_even(median(mark) * 10, 0) / 10 AS median_mark
        FROM stored_rows GROUP BY ALL
    )
    LEFT JOIN (SELECT kind, course_id, cmid, @round1(@share(favourable)) AS rate FROM outcomes GROUP BY ALL)
        USING (kind, course_id, cmid)
)
SELECT kind, course_id, cmid, 'mastery' AS rule,
    CASE WHEN mean_mark < 60 AND rate >= 50 THEN 'marginal' WHEN rate < 50 THEN 'low' ELSE 'good' END AS band
FROM figures WHERE kind = 'quiz' AND rate IS NOT NULL
UNION ALL SELECT kind, course_id, cmid, 'quiz_pass', if(rate < 70, 'concern', 'healthy')
FROM figures WHERE kind = 'quiz' AND rate IS NOT NULL
UNION ALL SELECT 'quiz', course_id, cmid, 'time_effect',
    CASE WHEN r > 0.3::DOUBLE THEN 'positive' WHEN r < -0.3::DOUBLE THEN 'negative' ELSE 'none' END
FROM time_score_trend
UNION ALL SELECT kind, course_id, cmid, 'grade_skew', if(median_mark < mean_mark - 10, 'skewed', 'clustered')
FROM figures WHERE kind = 'assign' AND mean_mark IS NOT NULL
UNION ALL SELECT kind, course_id, cmid, 'grade_level',
    CASE WHEN mean_mark >= 70 THEN 'strong' WHEN mean_mark >= 50 THEN 'moderate' ELSE 'struggling' END
FROM figures WHERE kind = 'assign' AND median_mark >= mean_mark - 10
UNION ALL SELECT kind, course_id, cmid, 'timeliness', if(rate < 60, 'concern', 'acceptable')
FROM figures WHERE kind = 'assign' AND rate IS NOT NULL
UNION ALL SELECT kind, course_id, cmid, 'h5p_pass', if(rate < 50, 'low', 'engaged')
FROM figures WHERE kind = 'h5pactivity' AND rate IS NOT NULL
UNION ALL SELECT kind, course_id, cmid, 'forum_activity', if(rate < 40, 'minimal', 'discussion')
FROM figures WHERE kind = 'forum' AND rate IS NOT NULL
