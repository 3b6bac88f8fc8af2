-- The bytes that repeat 50 of an earlier document, from every window of every text. For DuckDB, over a
-- table of documents with unique ids; the tests compare the suffix-array search with it.
WITH
spelled AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents
),
placed AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM spelled
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS ending_here
    FROM placed
),
judged AS (
    SELECT *, length(ending_here) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ending_here) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS removed
    FROM judged
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
