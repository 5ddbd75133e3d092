WITH lines AS (
    SELECT file_name[8:-9] AS area, try_cast(file_name[-8:-5] AS INT) AS year, line_no, line,
           if(regexp_full_match(line, '( *[0-9]{1,9} *,){2} *[0-9]{1,9} *'),
              string_split(line, ','), NULL) AS cells
    FROM {{landed_lines}}
    WHERE regexp_full_match(file_name, '(?s)census/.+[0-9]{4}\.csv')
      AND line_no > 1 AND trim(line, ' ') <> ''
)
SELECT area, year, line_no, cells[1]::INT AS age_label, cells[2]::BIGINT AS males,
       cells[3]::BIGINT AS females, if(cells IS NULL, line, NULL) AS bad_line
FROM lines
