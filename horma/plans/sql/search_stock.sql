WITH shoes AS (
    SELECT *, lower(strip_accents(name)) AS plain_name, lower(strip_accents(color)) AS plain_color
    FROM skus JOIN shoe_models USING (model_id)
), found AS (
    SELECT 1 AS search_no, * FROM shoes WHERE plain_name LIKE '%botin%'
    UNION ALL SELECT 2, * FROM shoes WHERE plain_color LIKE '%c_fe%' AND size::VARCHAR LIKE '%2%'
    UNION ALL SELECT 3, * FROM shoes WHERE plain_name LIKE '%tenis%' AND plain_color LIKE '%anil%'
    UNION ALL SELECT 4, * FROM shoes
    WHERE plain_name LIKE '%mo%sin%' AND plain_color LIKE '%marron%' AND size::VARCHAR LIKE '%.5%'
)
SELECT search_no, stock_id, name AS model, color, size, quantity, branch
FROM found JOIN branch_stock USING (sku_id)
