SELECT sku_id, {{100 * count(*) FILTER (quantity < 0) over count(*) to 2}} || '%' AS return_rate
FROM receipt_lines GROUP BY 1
