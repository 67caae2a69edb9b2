"""Brute-force reference implementations of the exact corpus queries in DuckDB SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
                                 lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY one, other
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM items WHERE width > 0
), split AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
