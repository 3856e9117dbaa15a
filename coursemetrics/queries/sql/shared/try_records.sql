-- The records of all good tries, with their place in the reply and the fields that many share.
-- uses: tries
WITH outer_lists AS (
    SELECT response_id, course_id, endpoint, item, asked_user, inner_list,
        CASE WHEN may_be_bare AND json_type(doc) = 'ARRAY' THEN doc ELSE doc -> ('$.' || outer_list) END
            -> '$[*]' AS elements
    FROM tries WHERE reason IS NULL
), parents AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS parent, generate_subscripts(elements, 1) AS outer_place
    FROM outer_lists
), inner_lists AS (
    SELECT * EXCLUDE (parent), @int(parent -> '$.assignmentid') AS assignmentid,
        CASE WHEN inner_list IS NULL THEN [parent] ELSE (parent -> ('$.' || inner_list)) -> '$[*]' END AS elements
    FROM parents
), unpacked AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS record, generate_subscripts(elements, 1) AS inner_place
    FROM inner_lists
)
SELECT response_id, course_id, endpoint, item, asked_user, record,
    row_number() OVER (PARTITION BY response_id ORDER BY outer_place, inner_place) AS place,
    @int(record -> 'id') AS id,
    @int(record -> 'userid') AS userid,
    assignmentid,
    @text(record -> 'name') AS name
FROM unpacked
WHERE json_type(record) = 'OBJECT'
