SELECT stock_id, quantity,
       CASE WHEN quantity < 0 THEN 'negative' WHEN quantity = 0 THEN 'empty'
            WHEN quantity <= 3 THEN 'low' ELSE 'ample' END AS level
FROM branch_stock
