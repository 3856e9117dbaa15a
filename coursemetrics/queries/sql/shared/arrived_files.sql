-- Every distinct file with its activity, if its name gives one, and its status.
SELECT *,
    CASE WHEN kind IS NULL THEN 'ignored'
         WHEN row_number() OVER (PARTITION BY kind, course_id, cmid ORDER BY written_at DESC, file_id DESC) = 1
         THEN 'current' ELSE 'superseded' END AS status
FROM (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(file_name, 'quiz_\d{1,18}\.csv') THEN 'quiz'
             WHEN regexp_full_match(file_name, 'assign_\d{1,18}\.csv') THEN 'assign'
             WHEN regexp_full_match(file_name, 'h5p_\d{1,18}\.csv') THEN 'h5pactivity'
             WHEN regexp_full_match(file_name, 'forum_\d{1,18}_posts\.csv') THEN 'forum'
             WHEN regexp_full_match(file_name, 'data_\d{1,18}\.csv') THEN 'data' END AS kind,
        CASE WHEN kind IS NOT NULL THEN TRY_CAST(regexp_extract(file_name, '_(\d+)', 1) AS BIGINT) END AS cmid
    FROM export_files
)
