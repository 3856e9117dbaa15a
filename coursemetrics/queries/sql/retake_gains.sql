-- uses: scored_attempts
SELECT course_id, cmid, later.try_no::INT AS try_no, count(*) AS retakes, @count(later.score > earlier.score) AS improved,
    @count(later.score >= 50 AND earlier.score < 50) AS turned_pass, avg(later.score - earlier.score) AS mean_gain,
    median(later.moment - earlier.moment) AS median_wait_seconds
FROM scored_attempts later JOIN scored_attempts earlier USING (kind, course_id, cmid, anon_user)
WHERE kind = 'quiz' AND later.try_no = earlier.try_no + 1
GROUP BY ALL
