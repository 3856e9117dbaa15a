-- uses: activity_figures
SELECT course_id, cmid, n_rows AS posts, contributors, n_active, n_single,
    @round1(100 * n_active / nullif(contributors, 0)) AS active_rate_pct
FROM activity_figures WHERE kind = 'forum' AND with_files
