WITH survivors AS (
    SELECT sku_id, min(sku_id) OVER (PARTITION BY model_id, size_id, color_id) AS survivor FROM skus
), shelves AS (
    SELECT stock_id, branch_id, coalesce(survivor, sku_id) AS sku_id, quantity,
           min(stock_id) OVER (PARTITION BY branch_id, coalesce(survivor, sku_id)) AS kept_id
    FROM branch_stock LEFT JOIN survivors USING (sku_id)
), stock AS (
    SELECT kept_id AS stock_id, branch_id, sku_id,
           sum(quantity)::BIGINT AS quantity, count(*) AS merged_rows
    FROM shelves GROUP BY 1, 2, 3
), lines AS (
    SELECT coalesce(survivor, sku_id) AS sku_id, count(DISTINCT sale_id) AS sales
    FROM receipt_lines LEFT JOIN survivors USING (sku_id) GROUP BY 1
), purchases AS (
    SELECT kept_id AS stock_id, count(DISTINCT order_id) AS orders,
           sum(purchase_lines.quantity)::BIGINT AS pairs
    FROM purchase_lines JOIN shelves USING (stock_id) GROUP BY 1
)
SELECT stock.*, coalesce(sales, 0) AS sku_lines,
       coalesce(orders, 0) AS order_lines, coalesce(pairs, 0) AS ordered
FROM stock LEFT JOIN lines USING (sku_id) LEFT JOIN purchases USING (stock_id)
