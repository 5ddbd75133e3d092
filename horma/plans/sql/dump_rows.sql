-- Every tuple for one of the 20 tables, and whether it is invalid, a duplicate or loaded.
WITH tuples AS (
    SELECT file_name, line_no, tuple_no, table_name, count(rule) = 0 AS is_valid,
           list(value ORDER BY place) AS fields, list(compared ORDER BY place) AS compared_fields,
           string_agg(compared, ',' ORDER BY place) FILTER (in_primary_key) AS row_key,
           count(*) - count(value) AS null_values,
           coalesce(sum(length(value)) FILTER (is_text), 0) AS text_chars
    FROM {{dump_values}} GROUP BY ALL
)
SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
               WHEN row_number() OVER same_key > 1 THEN 'duplicate' ELSE 'loaded' END AS fate
FROM tuples
WINDOW same_key AS (
    PARTITION BY table_name, is_valid, row_key ORDER BY file_name, line_no, tuple_no
)
