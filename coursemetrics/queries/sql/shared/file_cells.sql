-- One row per cell of every activity file. Row 0 is the header.
-- uses: arrived_files
WITH tokenised AS (
    SELECT file_id,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM arrived_files WHERE kind IS NOT NULL
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenised
), in_lines AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM in_lines QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS row_no,
    row_number() OVER (PARTITION BY file_id, line ORDER BY place) AS cell_no,
    CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
FROM filled
