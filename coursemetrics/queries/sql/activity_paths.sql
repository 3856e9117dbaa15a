-- uses: actions
WITH steps AS (
    SELECT course_id, anon_user, lag(kind) OVER route AS from_kind, lag(cmid) OVER route AS from_cmid,
        kind AS to_kind, cmid AS to_cmid, moment - lag(moment) OVER route AS gap
    FROM actions
    WINDOW route AS (PARTITION BY course_id, anon_user ORDER BY moment, cmid, kind)
)
SELECT course_id, from_kind, from_cmid, to_kind, to_cmid, count(*) AS moves, count(DISTINCT anon_user) AS students,
    median(gap::DOUBLE) AS median_gap_seconds,
    100::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY course_id, from_kind, from_cmid) AS share_pct
FROM steps WHERE from_kind <> to_kind OR from_cmid <> to_cmid
GROUP BY course_id, from_kind, from_cmid, to_kind, to_cmid
