-- uses: tries
SELECT response_id, course_id, wsfunction, reason,
    regexp_replace(CASE reason WHEN 'transport' THEN error WHEN 'exception' THEN @text(doc -> '$.message') END,
        '[0-9]+', '#', 'g') AS message,
    @code(asked_user) AS anon_user,
    bool_or(reason IS NULL) OVER (PARTITION BY course_id, wsfunction, item, asked_user) AS recovered
FROM tries
QUALIFY reason IS NOT NULL
