"""Brute-force DuckDB SQL reference queries for the exact corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
    ),
    numbered AS (
        SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle FROM numbered
        WINDOW three AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY i <= greatest(n - 2, 1)
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
    ),
    reached AS (
        SELECT doc_id AS origin, doc_id FROM documents
        UNION
        SELECT origin, other FROM reached JOIN links USING (doc_id)
    )
    SELECT origin AS doc_id, coalesce(any_value(n), 0) AS n_shingles,
           min(reached.doc_id) AS component_id, count(*) AS component_size
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id AS origin, n FROM sized) USING (origin)
    GROUP BY origin
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS w FROM benchmark),
    windows AS (
        SELECT item_id, w[i:i + 9] AS wanted
        FROM (SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS i FROM items WHERE len(w) > 0)
    ),
    texts AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
    ahead AS (
        SELECT doc_id, i, list(word) OVER ten AS seen
        FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts)
        WINDOW ten AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(i, i + len(wanted))) AS hit
        FROM ahead JOIN windows ON seen[1] = wanted[1] AND seen[:len(wanted)] = wanted
    )
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""
