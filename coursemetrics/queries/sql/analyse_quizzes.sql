-- uses: activity_figures
SELECT course_id, coalesce(first_title, 'Unknown Quiz') AS quiz_name, cmid, n_rows AS attempts,
    students AS unique_students, round_even(mean_mark * 100, 0) / 100 AS mean_score_pct,
    round_even(median_mark * 100, 0) / 100 AS median_score_pct, pass_rate_pct,
    round_even(mean_minutes * 100, 0) / 100 AS mean_duration_min
FROM activity_figures WHERE kind = 'quiz' AND with_files
