SELECT order_id, stock_id, quantity AS pairs,
       (quantity::HUGEINT * unit_cost)::DECIMAL(21, 2) AS line_cost
FROM purchase_lines
