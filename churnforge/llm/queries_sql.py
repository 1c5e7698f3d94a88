"""DuckDB reference SQL for the exact corpus queries. Compares words without hashes or sketches; for small tables."""

import string

_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _tokenize_sql(
    table: str, id_col: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build SQL for each `word`, its position `place`, and the n-gram `run` starting there (shorter at the end)."""
    return f"""
        SELECT {id_col}, place, word,
            list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
        FROM (
            SELECT row, {id_col}, unnest(found) AS word, generate_subscripts(found, 1) AS place
            FROM (SELECT row_number() OVER () AS row, *, regexp_extract_all({text_expr}, '{pattern}') AS found FROM {table})
        )"""


BENCHMARK_HITS = f"""
    WITH words AS ({_tokenize_sql("documents", "doc_id", _lower_sql("text"), _ALPHANUMERIC_WORD, 10)}),
    item_words AS ({_tokenize_sql("benchmark", "item_id", _lower_sql("text"), _ALPHANUMERIC_WORD, 10)}),
    windows AS (SELECT item_id::VARCHAR AS item_id, run FROM item_words WHERE place = 1 OR len(run) = 10),
    probes AS (
        SELECT doc_id, place, run[:width] AS run
        FROM words JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
        FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM probes NATURAL JOIN windows)
        GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
        sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM documents
    LEFT JOIN (SELECT doc_id, count(*) AS n_words FROM words GROUP BY doc_id) USING (doc_id)
    LEFT JOIN hits USING (doc_id)
"""

REPEATED_SUBSTRINGS = f"""
    WITH words AS ({_tokenize_sql("documents", "doc_id", "text", _WORD, 35)}),
    starts AS (
        SELECT * EXCLUDE (run), len(run) = 35 AND count(*) OVER (PARTITION BY array_to_string(run, ' ')) > 1 AS repeats
        FROM words
    ),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""

REPEATED_LINES = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(found) AS line, generate_subscripts(found, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS found FROM documents)
    ),
    keyed AS (SELECT *, regexp_replace({_lower_sql("line")}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key FROM lines),
    judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE words AS ({_tokenize_sql("documents", "doc_id", _lower_sql("text"), _WORD, 3)}),
    shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM words WHERE place = 1 OR len(run) = 3)
    ),
    links AS MATERIALIZED (
        SELECT one.doc_id AS reached, other.doc_id AS partner
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
    ),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, partner FROM reachable JOIN links USING (reached)
    )
    SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
    GROUP BY doc_id
"""
