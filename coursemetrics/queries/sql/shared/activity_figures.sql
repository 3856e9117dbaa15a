-- The figures of every activity, once with its current file taken in and once as it is stored.
-- uses: merged_rows, stored_rows
SELECT with_files, kind, course_id, cmid, source, count(*) AS n_rows,
    first(title ORDER BY row_no, loaded_at, title) FILTER (WHERE title <> '') AS first_title,
    CASE WHEN NOT bool_or(lacks_users) THEN count(DISTINCT anon_user) END AS students,
    @mean(mark) AS mean_mark, median(mark) AS median_mark, @mean(minutes) AS mean_minutes,
    @count(mark >= 50) AS n_pass, @count(mark < 50) AS n_fail, @round1(@share(mark >= 50)) AS pass_rate_pct,
    @count(punctual) AS n_ontime, @count(NOT punctual) AS n_late, @round1(@share(punctual)) AS ontime_pct,
    count(mark + minutes) AS pairs, count(DISTINCT anon_user) AS contributors,
    count(DISTINCT anon_user) FILTER (WHERE own_rows >= 2) AS n_active,
    count(anon_user) FILTER (WHERE own_rows = 1) AS n_single
FROM (
    SELECT *, count(*) OVER (PARTITION BY with_files, kind, course_id, cmid, anon_user) AS own_rows
    FROM (
        SELECT *, true AS with_files FROM merged_rows
        UNION ALL BY NAME SELECT *, false AS with_files, false AS lacks_users FROM stored_rows
    )
)
GROUP BY ALL
