SELECT * EXCLUDE (branch) FROM branch_stock ORDER BY branch_id, quantity DESC, stock_id
