-- uses: scored_attempts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY course_id, anon_user ORDER BY moment, cmid) AS place,
        row_number() OVER (PARTITION BY course_id, anon_user, score < 50 ORDER BY moment, cmid) AS place_among_like,
        count(*) OVER (PARTITION BY course_id, anon_user) AS n
    FROM scored_attempts WHERE kind = 'quiz'
)
SELECT course_id, anon_user, min(moment) AS first_unix, arg_min(cmid, place) AS first_cmid,
    list(moment ORDER BY place)[3] AS alert_unix, count(*) AS fails, max(place) < max(n) AS recovered
FROM numbered WHERE score < 50
GROUP BY course_id, anon_user, place - place_among_like HAVING count(*) >= 3
