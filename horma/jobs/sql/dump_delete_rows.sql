WITH RECURSIVE loaded AS MATERIALIZED (
    SELECT * FROM {{dump_rows}} WHERE fate = 'loaded'
), pointers AS MATERIALIZED (
    SELECT table_name, row_key, parent, compared_fields[place] AS target, on_delete,
           CASE table_name WHEN 'ventas' THEN fields[2] WHEN 'pedidos' THEN fields[3] END AS day
    FROM loaded JOIN {{dump_columns}} USING (table_name)
    WHERE parent IS NOT NULL
), idle AS (
    SELECT table_name, row_key FROM loaded
    WHERE table_name IN ('clientes', 'vendedores', 'proveedores')
    EXCEPT
    SELECT parent, target FROM pointers WHERE day > '2025-10-01'
), homes AS (
    SELECT parent AS table_name, target AS row_key
    FROM pointers JOIN idle USING (table_name, row_key) WHERE parent = 'direcciones'
), requests AS MATERIALIZED (
    SELECT table_name, row_key, [table_name, row_key] AS request FROM loaded
    WHERE table_name = 'modelos'
       OR [table_name, row_key] IN (SELECT [table_name, row_key] FROM (FROM idle UNION FROM homes))
), reached (request, parent, target) AS (
    SELECT request, table_name, row_key FROM requests
    UNION
    SELECT request, table_name, row_key FROM reached JOIN pointers USING (parent, target)
    WHERE on_delete = 'C'
), blocked AS (
    SELECT request, count(DISTINCT [table_name, row_key]) AS found
    FROM reached JOIN pointers USING (parent, target) WHERE on_delete <> 'C' GROUP BY 1
), gone AS (
    SELECT DISTINCT parent AS table_name, target AS row_key, true AS is_gone
    FROM reached ANTI JOIN blocked USING (request)
)
SELECT table_name, replace(row_key, '.00', '') AS row_key, request IS NOT NULL AS requested,
       coalesce(is_gone, false) AS deleted, coalesce(found, 0) AS blockers
FROM requests LEFT JOIN blocked USING (request) FULL JOIN gone USING (table_name, row_key)
