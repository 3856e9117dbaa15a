-- uses: enrolled
WITH lengths AS (SELECT unnest([4, 6, 8, 10, 12, 16]) AS hex_digits), codes AS (
    SELECT hex_digits, left(sha256('$salt' || userid), hex_digits) AS code, count(DISTINCT userid) AS users
    FROM enrolled, lengths GROUP BY ALL
)
SELECT hex_digits, coalesce(sum(users), 0)::BIGINT AS n_users, count(code) AS n_codes,
    coalesce(sum(users) FILTER (WHERE users > 1), 0)::BIGINT AS users_colliding, coalesce(max(users), 0) AS largest_group
FROM lengths LEFT JOIN codes USING (hex_digits) GROUP BY ALL
