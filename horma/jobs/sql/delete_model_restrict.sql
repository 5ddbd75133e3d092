WITH products AS (
    SELECT sku_id, model_id,
           (SELECT count(*) FROM branch_stock WHERE sku_id = skus.sku_id) AS shelves,
           (SELECT count(*) FROM receipt_lines WHERE sku_id = skus.sku_id) AS lines
    FROM skus
), selling AS (
    SELECT model_id FROM receipt_lines JOIN receipts USING (sale_id) JOIN skus USING (sku_id)
    WHERE DATE '2025-12-31' - sale_date < 180
)
SELECT model_id, count(sku_id) AS sku_count,
       coalesce(sum(shelves), 0)::BIGINT AS blocking_stock_rows,
       coalesce(sum(lines), 0)::BIGINT AS blocking_sale_lines,
       blocking_stock_rows + blocking_sale_lines = 0 AS deleted,
       if(deleted, 0, sku_count) AS skus_left
FROM shoe_models ANTI JOIN selling USING (model_id) LEFT JOIN products USING (model_id)
GROUP BY 1
