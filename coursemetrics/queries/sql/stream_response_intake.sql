-- uses: tries, try_records
SELECT course_id, wsfunction, @count(reason IS NULL) AS good_tries, count(reason) AS bad_tries,
    coalesce(sum(n), 0)::BIGINT AS n_records, max(fetched_at) FILTER (WHERE reason IS NULL) AS last_good_at
FROM tries LEFT JOIN (SELECT response_id, count(*) AS n FROM try_records GROUP BY ALL) USING (response_id)
GROUP BY ALL
