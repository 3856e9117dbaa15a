-- uses: stored_rows
SELECT kind, course_id, cmid, count(*) AS n, min(mark) AS min_value, max(mark) AS max_value, avg(mark) AS mean_value,
    median(mark) AS median_value, CASE WHEN kind <> 'assign' AND max(mark) <= 101 THEN 50::DOUBLE END AS pass_threshold,
    CASE WHEN pass_threshold IS NOT NULL THEN @round1(@share(mark >= 50)) END AS pass_rate_pct
FROM stored_rows WHERE mark IS NOT NULL GROUP BY kind, course_id, cmid
