SELECT (row_number() OVER (ORDER BY units DESC, sku_id))::INT AS position, *
FROM {{product_sales_stats}}
QUALIFY position <= 10
