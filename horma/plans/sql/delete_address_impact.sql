WITH RECURSIVE loaded AS MATERIALIZED (
    SELECT * FROM {{dump_rows}} WHERE fate = 'loaded'
), pointers AS MATERIALIZED (
    SELECT table_name, row_key, parent, compared_fields[place] AS target, on_delete
    FROM loaded JOIN {{dump_columns}} USING (table_name)
    WHERE parent IS NOT NULL
), removed (address_id, parent, target) AS (
    SELECT fields[1]::BIGINT, table_name, row_key FROM loaded WHERE table_name = 'direcciones'
    UNION
    SELECT address_id, table_name, row_key FROM removed JOIN pointers USING (parent, target)
    WHERE on_delete = 'C'
), blocked AS (
    SELECT address_id, count(DISTINCT [table_name, row_key]) AS found
    FROM removed JOIN pointers USING (parent, target) WHERE on_delete <> 'C' GROUP BY 1
)
SELECT address_id, count(*) AS rows_deleted, count(DISTINCT parent)::INT AS tables_touched,
       coalesce(found, 0) AS blockers, found IS NULL AS allowed
FROM removed LEFT JOIN blocked USING (address_id)
GROUP BY address_id, found
