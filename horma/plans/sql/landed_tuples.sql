-- The tuples of the insert lines under dump/ and append/; a broken line has tuple_no 0.
WITH inserts AS (
    SELECT *, 'NULL|-?[0-9]+(?:\.[0-9]+)?|''(?:[^''\\]|\\.)*''' AS field,
           '\((?:' || field || ')(?:,(?:' || field || '))*\)' AS tuple,
           regexp_full_match(
               line,
               'INSERT INTO `\w+` ' || if(file_name LIKE 'append/%', '\(`\w+`(,`\w+`)*\) ', '')
                   || 'VALUES ' || tuple || '(,' || tuple || ')*;'
           ) AS whole
    FROM {{landed_lines}}
    WHERE starts_with(line, 'INSERT INTO ')
), tuples AS (
    SELECT file_name, line_no, field, split_part(line, '`', 2) AS table_name,
           regexp_extract_all(split_part(line, ' ', 4), '`(\w+)`', 1) AS listed,
           generate_subscripts(found, 1)::INT AS tuple_no, unnest(found) AS written
    FROM (SELECT *, regexp_extract_all(line, tuple) AS found FROM inserts WHERE whole)
)
SELECT file_name, line_no, tuple_no, table_name, listed,
       [CASE WHEN x = 'NULL' THEN NULL WHEN x[1] <> '''' THEN x
             ELSE coalesce(array_to_string(
                 [CASE c WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\0' THEN chr(0)
                         WHEN '\Z' THEN chr(26) ELSE c[-1] END
                  FOR c IN regexp_extract_all(x[2:-2], '\\?.')], ''), '')
        END FOR x IN regexp_extract_all(written, field)] AS fields
FROM tuples
UNION ALL
SELECT file_name, line_no, 0, NULL, NULL, NULL FROM inserts WHERE NOT whole
