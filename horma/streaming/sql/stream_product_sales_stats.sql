SELECT sku_id, sum(quantity)::BIGINT AS units, sum(subtotal)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT sale_id) AS sales, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM receipt_lines JOIN receipts USING (sale_id)
GROUP BY 1
