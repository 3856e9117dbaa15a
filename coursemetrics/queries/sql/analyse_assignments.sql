-- uses: activity_figures
SELECT course_id, coalesce(first_title, 'Unknown Assignment') AS assign_name, cmid, n_rows AS submissions,
    students AS unique_students, round_even(mean_mark * 10, 0) / 10 AS mean_grade,
    round_even(median_mark * 10, 0) / 10 AS median_grade, ontime_pct AS ontime_submission_pct, n_ontime, n_late
FROM activity_figures WHERE kind = 'assign' AND with_files
