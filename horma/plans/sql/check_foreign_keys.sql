WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'shoppers', 'neighborhood_id', neighborhood_id
    FROM shoppers ANTI JOIN neighborhoods USING (neighborhood_id)
    UNION ALL SELECT 'sellers', 'branch_neighborhood_id', branch_neighborhood_id
    FROM sellers ANTI JOIN neighborhoods ON branch_neighborhood_id = neighborhood_id
    UNION ALL SELECT 'skus', 'model_id', model_id FROM skus ANTI JOIN shoe_models USING (model_id)
    UNION ALL SELECT 'branch_stock', 'sku_id', sku_id
    FROM branch_stock ANTI JOIN skus USING (sku_id)
    UNION ALL SELECT 'receipt_lines', 'sku_id', sku_id
    FROM receipt_lines ANTI JOIN skus USING (sku_id)
    UNION ALL SELECT 'purchase_lines', 'order_id', order_id
    FROM purchase_lines ANTI JOIN purchase_orders USING (order_id)
    UNION ALL SELECT 'purchase_lines', 'stock_id', stock_id
    FROM purchase_lines ANTI JOIN branch_stock USING (stock_id)
    UNION ALL SELECT 'receipts', 'customer_id', customer_id
    FROM receipts ANTI JOIN shoppers USING (customer_id)
    UNION ALL SELECT 'receipts', 'seller_id', seller_id
    FROM receipts ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'receipt_lines', 'sale_id', sale_id
    FROM receipt_lines ANTI JOIN receipts USING (sale_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL
