WITH given AS (
    SELECT file_name, line_no, tuple_no, fields[list_position(listed, 'proveedor_id')] AS supplier,
           fields[list_position(listed, 'fecha_pedido')] AS day,
           'estatus' NOT IN listed AS defaulted,
           lower(if(defaulted, 'Pendiente', fields[list_position(listed, 'estatus')]))
               AS plain_status
    FROM {{landed_tuples}}
    WHERE file_name LIKE 'append/%' AND table_name = 'pedidos' AND len(fields) = len(listed)
      AND list_sort(listed) IN (
          ['fecha_pedido', 'proveedor_id'], ['estatus', 'fecha_pedido', 'proveedor_id']
      )
)
SELECT file_name, line_no, tuple_no, try_cast(supplier AS BIGINT) AS proveedor_id,
       try_cast(day AS DATE) AS fecha_pedido, listed_status AS estatus, defaulted
FROM given JOIN {{order_statuses}} USING (plain_status)
WHERE regexp_full_match(supplier, '[0-9]+') AND proveedor_id <= 4294967295
  AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND fecha_pedido >= DATE '0001-01-01'
