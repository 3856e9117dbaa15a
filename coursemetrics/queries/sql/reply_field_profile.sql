-- uses: tries
WITH RECURSIVE nodes AS (
    SELECT response_id, '$' AS path, doc FROM tries WHERE reason IS NULL
    UNION ALL
    SELECT response_id, path || child.step, coalesce(child.doc, 'null'::JSON)
    FROM (
        SELECT response_id, path, unnest(CASE json_type(doc)
            WHEN 'ARRAY' THEN [{'step': '[]', 'doc': element} FOR element IN json_extract(doc, '$[*]')]
            WHEN 'OBJECT' THEN [
                {'step': '.' || name,
                 'doc': json_extract(doc, '$.*')[-list_position(list_reverse(json_keys(doc)), name)]}
                FOR name IN list_distinct(json_keys(doc))]
        END) AS child
        FROM nodes
    )
)
SELECT wsfunction, path,
    CASE WHEN json_type(nodes.doc) = 'VARCHAR' THEN 'string'
         WHEN json_type(nodes.doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(json_type(nodes.doc))
    END AS json_type,
    count(*) AS n_values, count(DISTINCT response_id) AS replies, count(DISTINCT course_id) AS courses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes JOIN tries USING (response_id)
GROUP BY ALL
