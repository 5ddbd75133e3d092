WITH purchases AS (
    SELECT purchase_orders.*, purchase_lines.quantity, branch_id, sku_id
    FROM purchase_lines JOIN purchase_orders USING (order_id) JOIN branch_stock USING (stock_id)
), coming AS (
    SELECT branch_id, sku_id, sum(quantity) AS ordered
    FROM purchases WHERE lower(status) = 'pendiente' GROUP BY ALL
), suppliers AS (
    SELECT sku_id, first(supplier_id ORDER BY order_date DESC, order_id DESC) AS supplier_id
    FROM purchases WHERE lower(status) <> 'cancelado' GROUP BY 1
)
SELECT branch_id, sku_id, on_hand, coalesce(sold, 0)::BIGINT AS demand,
       coalesce(ordered, 0)::BIGINT AS pending, demand - on_hand - pending AS to_order, supplier_id
FROM (SELECT branch_id, sku_id, sum(quantity)::BIGINT AS on_hand FROM branch_stock GROUP BY ALL)
LEFT JOIN {{branch_demand}} USING (branch_id, sku_id)
LEFT JOIN coming USING (branch_id, sku_id)
LEFT JOIN suppliers USING (sku_id)
WHERE to_order > 0
