-- uses: tries
SELECT course_id, wsfunction, params, coalesce(min(turn) FILTER (WHERE usable), 3)::INT AS tries,
    bool_or(usable) AS ok,
    arg_min(response_id, turn) FILTER (WHERE usable) AS response_id, arg_min(body, turn) FILTER (WHERE usable) AS body
FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, wsfunction, params ORDER BY fetched_at, response_id) AS turn,
        reason IS NULL AND turn <= 3 AS usable
    FROM tries
)
GROUP BY ALL
