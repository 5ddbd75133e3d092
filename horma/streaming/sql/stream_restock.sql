SELECT stock_id, count(delta) AS restocks, coalesce(sum(delta), 0)::BIGINT AS added,
       quantity + added AS quantity
FROM branch_stock LEFT JOIN {{restocks_as_arrived}} USING (stock_id)
GROUP BY stock_id, branch_stock.quantity
