"""Reference implementations of selected corpus queries in plain DuckDB SQL, used by the tests."""

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), chunks AS (
    -- Slicing takes as long as the whole string, so the strings are cut from short chunks.
    SELECT doc_id, n_bytes, base, digits[2 * base + 1 : 2 * (base + 400)] AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 199, 200)) AS base FROM texts)
), repeated AS (
    SELECT doc_id, base + step AS start
    FROM (SELECT *, unnest(range(least(200, n_bytes - 199 - base))) AS step FROM chunks)
    QUALIFY count(*) OVER (PARTITION BY md5(digits[2 * step + 1 : 2 * (step + 200)])) > 1
), bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), judged AS (
    SELECT bytes.doc_id, place, byte, coalesce(place < start + 200, false) AS is_removed,
           lag(is_removed, 1, false) OVER (PARTITION BY bytes.doc_id ORDER BY place) AS continues
    FROM bytes ASOF LEFT JOIN repeated ON bytes.doc_id = repeated.doc_id AND place >= start
)
SELECT doc_id, n_bytes,
       count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND NOT continues) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, n_bytes
"""
