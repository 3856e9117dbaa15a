-- What each kind's split counts: passing attempts, punctual submissions, returning contributors.
-- uses: stored_rows
SELECT * FROM (
    SELECT kind, course_id, cmid, CASE kind WHEN 'assign' THEN punctual ELSE mark >= 50 END AS favourable FROM stored_rows
    UNION ALL
    SELECT 'forum', course_id, cmid, count(*) >= 2
    FROM stored_posts WHERE anon_user IS NOT NULL GROUP BY course_id, cmid, anon_user
) WHERE favourable IS NOT NULL
