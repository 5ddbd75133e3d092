WITH sold AS (
    SELECT sku_id, sum(quantity) AS pairs, count(DISTINCT sale_id) AS tickets,
           min(sale_date) AS first_sale, max(sale_date) AS last_sale
    FROM receipt_lines LEFT JOIN receipts USING (sale_id)
    GROUP BY 1
)
SELECT sku_id, name AS model, color, size, coalesce(pairs, 0)::BIGINT AS units,
       coalesce(tickets, 0) AS sales,
       coalesce({{pairs over tickets to 4}}, 0)::DECIMAL(20, 4) AS units_per_sale,
       first_sale, last_sale
FROM skus LEFT JOIN shoe_models USING (model_id) LEFT JOIN sold USING (sku_id)
