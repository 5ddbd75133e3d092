SELECT order_id, stock_id, purchase_lines.quantity, sku_id, size, color
FROM purchase_lines LEFT JOIN branch_stock USING (stock_id) LEFT JOIN skus USING (sku_id)
