WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id::VARCHAR AS item_id, least(len(w), 10) AS words,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS run
    FROM texts WHERE is_item AND len(w) > 0),
runs AS (
    SELECT id, unnest(range(1, len(w) - words + 2)) AS first,
           unnest([array_to_string(w[i:i + words - 1], ' ')
                   FOR i IN range(1, len(w) - words + 2)]) AS run
    FROM texts, (SELECT DISTINCT words FROM windows) WHERE NOT is_item),
found AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT id, item_id, unnest(range(first, first + words)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
