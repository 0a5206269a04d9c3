"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Each reads from a ``documents`` view."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_WORDS = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="coalesce(text, '')")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
marked AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 3
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
),
reached (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
