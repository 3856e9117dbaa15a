-- The newest good try of each request.
-- uses: tries
SELECT * FROM tries
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY course_id, wsfunction, item, asked_user ORDER BY fetched_at DESC, response_id DESC) = 1
