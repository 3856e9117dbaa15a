"""DuckDB reference queries for the parts of the corpus query results that can be expressed in SQL.

All queries require a ``documents`` view with unique IDs.
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

BASE_LICENSES_SQL = rf"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS place FROM texts),
places AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER along = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER along = 'public' AND lead(word, 2) OVER along = 'license'
                THEN 'gpl'
           END AS label
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

BASE_QUALITY_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD}) AS w,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
windows AS (SELECT doc_id, w, unnest(range(1, len(w) - 6)) AS place FROM texts),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w[place:place + 7]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
       length(whole) - length(regexp_replace(whole, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[place:place + 3], ' ') AS shingle
    FROM (SELECT doc_id, w, unnest(range(1, greatest(len(w) - 2, 2))) AS place FROM texts WHERE len(w) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM common JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""

_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

# Also requires a ``benchmark`` view.
BM25_RANKING_SQL = f"""
WITH occurrences AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM occurrences GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_terms FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM occurrences SEMI JOIN asked USING (term) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus
    GROUP BY term, n_documents
),
dampings AS (SELECT doc_id, 50 + 50 * n * n_documents // n_terms AS m FROM lengths, corpus),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN dampings USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
