-- uses: records
SELECT *, count(*) OVER (PARTITION BY anon_user) AS courses
FROM (
    SELECT course_id, @code(id) AS anon_user, count(*) AS listings
    FROM records WHERE endpoint = 'roster' AND id IS NOT NULL GROUP BY ALL
)
