-- The last record of each id in each answer to a course-wide request.
-- uses: records
SELECT *, count(*) OVER same_id AS listings, min(place) OVER same_id AS first_place
FROM records
WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY response_id, id)
QUALIFY place = max(place) OVER same_id
