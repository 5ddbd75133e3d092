SELECT order_date AS day, 'ordered' AS direction, sum(quantity)::BIGINT AS units
FROM purchase_lines JOIN purchase_orders USING (order_id) GROUP BY 1
UNION ALL
SELECT sale_date, 'sold', sum(quantity)::BIGINT
FROM receipt_lines JOIN receipts USING (sale_id) GROUP BY 1
