SELECT branch_id, sku_id, sum(quantity) AS sold
FROM receipt_lines JOIN receipts USING (sale_id) JOIN sellers USING (seller_id)
WHERE DATE '2025-12-31' - sale_date BETWEEN 0 AND 179
GROUP BY ALL
