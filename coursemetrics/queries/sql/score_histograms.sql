-- uses: stored_rows
WITH ranges AS (
    SELECT kind, course_id, cmid, CASE WHEN min(mark) = max(mark) THEN 0.5 ELSE 0 END::DOUBLE AS margin,
        min(mark) - margin AS lo, max(mark) + margin AS hi
    FROM stored_rows WHERE mark IS NOT NULL GROUP BY kind, course_id, cmid
), bins AS (
    SELECT kind, course_id, cmid, bin::INT AS bin, lo + bin * ((hi - lo) / 10) AS bin_lo,
        CASE WHEN bin = 9 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 10) END AS bin_hi
    FROM ranges, range(10) AS numbers(bin)
)
SELECT kind, course_id, cmid, bin, bin_lo, bin_hi, @count(mark >= bin_lo AND (mark < bin_hi OR bin = 9)) AS n
FROM bins JOIN stored_rows USING (kind, course_id, cmid) GROUP BY ALL
