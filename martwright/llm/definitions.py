"""Reference DuckDB SQL over ``documents``, used by the tests to verify the results of the exact queries."""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
    max(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY text)
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, strlen(coalesce(text, '')) AS n_bytes FROM documents
),
strings AS (
    SELECT doc_id, start, data[start + 1 : start + 100] AS string
    FROM (SELECT doc_id, data, unnest(range(n_bytes)) AS start FROM texts)
),
judged AS (
    SELECT doc_id, start, hex(string[1:1]) AS byte,
        octet_length(string) = 100 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, start) > 1 AS is_repeat
    FROM strings
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (in_order ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY start) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
"""
