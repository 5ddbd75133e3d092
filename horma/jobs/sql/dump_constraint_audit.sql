WITH loaded AS MATERIALIZED (
    SELECT * FROM {{dump_rows}} WHERE fate = 'loaded'
), declared AS {{dump_columns}}, keys AS (
    SELECT table_name, 'unique' AS kind, unique_key AS key_columns, NULL AS parent,
           list(place ORDER BY place) AS places
    FROM declared WHERE column_name IN string_split(unique_key, ',') GROUP BY table_name, unique_key
    UNION ALL
    SELECT table_name, 'foreign', column_name, parent, [place] FROM declared
    WHERE parent IS NOT NULL
), judged AS (
    SELECT keys.*, row_key, list_select(compared_fields, places) AS held,
           count(*) OVER (PARTITION BY table_name, kind, key_columns, held) AS holders
    FROM keys LEFT JOIN loaded USING (table_name)
)
SELECT judged.table_name, kind, key_columns, count(judged.row_key) AS checked,
       count(judged.row_key) FILTER (
           if(kind = 'unique', holders > 1 AND list_count(held) = len(held), target.row_key IS NULL)
       ) AS violations
FROM judged LEFT JOIN loaded AS target ON target.table_name = parent AND target.row_key = held[1]
GROUP BY ALL
