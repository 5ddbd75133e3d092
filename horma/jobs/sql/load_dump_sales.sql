SELECT fields[1]::BIGINT AS sale_id, fields[2]::DATE AS sale_date, fields[3] AS sale_time,
       fields[4]::DECIMAL(10, 2) AS total, fields[5]::BIGINT AS customer_id,
       fields[6]::BIGINT AS seller_id, fields[2][1:7] AS sale_month
FROM {{dump_rows}}
WHERE table_name = 'ventas' AND fate = 'loaded'
