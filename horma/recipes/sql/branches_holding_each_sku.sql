SELECT sku_id, string_agg(branch, '; ' ORDER BY first_id, branch) AS branches
FROM (
    SELECT sku_id, branch, min(branch_id) AS first_id FROM branch_stock WHERE quantity > 0
    GROUP BY ALL
)
GROUP BY 1
