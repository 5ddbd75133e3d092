SELECT order_id, stock_id, order_date, status, purchase_lines.quantity AS ordered,
       branch_stock.quantity AS on_hand
FROM purchase_lines JOIN purchase_orders USING (order_id) JOIN branch_stock USING (stock_id)
