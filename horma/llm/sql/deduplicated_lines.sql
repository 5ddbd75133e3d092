WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS owner
    FROM keyed
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (doc_id <> owner) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(doc_id = owner, true)), ''
       )) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY row_no, doc_id
