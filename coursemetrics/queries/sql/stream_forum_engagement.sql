SELECT course_id, cmid, sum(own)::BIGINT AS posts, @count(own >= 2) AS n_active, @count(own = 1) AS n_single,
    @round1(@share(own >= 2)) AS active_rate_pct, if(active_rate_pct < 40, 'minimal', 'discussion') AS band
FROM (
    SELECT course_id, cmid, anon_user, count(DISTINCT postid) AS own
    FROM stored_posts WHERE postid IS NOT NULL AND anon_user IS NOT NULL GROUP BY ALL
)
GROUP BY course_id, cmid
