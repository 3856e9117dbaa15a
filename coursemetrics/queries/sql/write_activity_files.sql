-- uses: stored_rows
SELECT kind, course_id, cmid, count(*) AS n_rows, count(DISTINCT nullif(anon_user, '')) AS students,
    min(nullif(title, '')) AS activity_name, sum(length(concat(title, subject)))::BIGINT AS text_chars
FROM stored_rows GROUP BY ALL
