SELECT fields[1]::BIGINT AS stock_id, fields[2]::BIGINT AS branch_id, fields[3]::BIGINT AS sku_id,
       fields[4]::INT AS quantity, file_name, count(*) OVER (PARTITION BY row_key) AS versions
FROM {{dump_rows}}
WHERE table_name = 'inventario_sucursales' AND is_valid
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY file_name, line_no, tuple_no) = versions
