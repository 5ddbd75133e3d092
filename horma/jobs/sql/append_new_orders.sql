SELECT row_number() OVER (ORDER BY file_name, line_no, tuple_no) + (
           SELECT coalesce(max(fields[1]::BIGINT), 0) FROM {{dump_rows}}
           WHERE table_name = 'pedidos' AND is_valid
       ) AS order_id,
       proveedor_id AS supplier_id, fecha_pedido AS order_date, estatus AS status,
       file_name, line_no, tuple_no
FROM {{new_orders_with_defaults}}
