WITH keys (table_name, row_id, parts) AS (
    SELECT 'shoppers', customer_id, [email] FROM shoppers
    UNION ALL SELECT 'sellers', seller_id, [email] FROM sellers
    UNION ALL SELECT 'shoe_models', model_id, [name] FROM shoe_models
    UNION ALL SELECT 'neighborhoods', neighborhood_id, [municipality_code, postal_code, name]
    FROM neighborhoods
    UNION ALL SELECT 'branch_stock', stock_id, [branch_id, sku_id]::VARCHAR[] FROM branch_stock
)
SELECT table_name, row_id, min(row_id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM keys
WINDOW alike AS (PARTITION BY table_name, [lower(strip_accents(x)) FOR x IN parts])
QUALIFY group_size > 1
