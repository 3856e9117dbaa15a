-- uses: actions
WITH gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY anon_user ORDER BY moment) AS gap FROM actions
), numbered AS (
    SELECT *, sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY anon_user ORDER BY moment) AS sitting FROM gaps
)
SELECT anon_user, min(moment) AS start_unix, max(moment) AS end_unix, count(*) AS actions,
    count(DISTINCT course_id) AS courses, count(DISTINCT kind) AS kinds
FROM numbered GROUP BY anon_user, sitting
