SELECT stock_id, branch_id, branch, sku_id, (quantity + coalesce(coming, 0))::BIGINT AS quantity
FROM branch_stock LEFT JOIN (
    SELECT stock_id, sum(quantity) AS coming
    FROM purchase_lines JOIN purchase_orders USING (order_id)
    WHERE lower(status) = 'pendiente' GROUP BY 1
) USING (stock_id)
