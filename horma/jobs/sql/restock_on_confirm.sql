SELECT stock_id, branch_id, sku_id, quantity::BIGINT AS quantity_before, count(delta) AS restocks,
       coalesce(sum(delta), 0)::BIGINT AS added, quantity_before + added AS quantity
FROM branch_stock LEFT JOIN {{restocks_as_made}} USING (stock_id)
GROUP BY 1, 2, 3, 4
