-- uses: activity_figures
SELECT course_id, cmid, coalesce(first_title, 'Unknown H5P') AS h5p_name, n_rows AS attempts, n_pass, n_fail,
    pass_rate_pct
FROM activity_figures WHERE kind = 'h5pactivity' AND with_files
