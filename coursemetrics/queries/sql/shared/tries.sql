-- Every distinct try with its request ids and, if it is bad, the reason.
-- uses: endpoints
SELECT *,
    CASE WHEN http_status IS NULL THEN 'transport'
         WHEN http_status >= 400 THEN 'http'
         WHEN doc IS NULL THEN 'bad_json'
         WHEN (doc -> '$.exception')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'exception'
    END AS reason
FROM (
    SELECT *,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        TRY_CAST(regexp_extract('&' || params || '&', '&' || regexp_escape(item_parameter) || '=(-?\d+)&', 1) AS BIGINT)
            AS item,
        CASE WHEN endpoint = 'quiz attempts'
            THEN TRY_CAST(regexp_extract('&' || params || '&', '&userid=(-?\d+)&', 1) AS BIGINT) END AS asked_user
    FROM (SELECT DISTINCT * FROM ws_responses) LEFT JOIN endpoints USING (wsfunction)
)
