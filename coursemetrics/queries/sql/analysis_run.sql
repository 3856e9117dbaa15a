-- uses: activity_figures
SELECT kind, course_id, cmid, source, n_rows, mean_mark IS NOT NULL AS has_histogram,
    CASE kind WHEN 'assign' THEN ontime_pct IS NOT NULL WHEN 'forum' THEN coalesce(students, 0) > 0
        ELSE mean_mark IS NOT NULL END AS has_split,
    pairs >= 3 AS has_scatter
FROM activity_figures WHERE with_files
