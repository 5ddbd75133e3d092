SELECT order_id, stock_id FROM purchase_lines
WHERE stock_id IN (SELECT stock_id FROM branch_stock WHERE quantity <= 0)
