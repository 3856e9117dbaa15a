-- uses: tries
SELECT wsfunction, timezone('UTC', fetched_at)::DATE AS fetch_day, count(*) AS tries, count(reason) AS failed,
    @count(try_no > 1) AS retries, @count(reason IS NOT NULL AND try_no >= 3) AS gave_up,
    count(DISTINCT course_id) AS courses, sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes,
    @share(reason IS NOT NULL) AS failure_rate_pct
FROM tries GROUP BY ALL
