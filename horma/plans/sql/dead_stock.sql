WITH moving AS (
    SELECT sku_id FROM receipt_lines JOIN receipts USING (sale_id)
    WHERE DATE '2025-12-31' - sale_date < 180
    GROUP BY 1 HAVING sum(quantity) > 0
), full_shelves AS (
    SELECT * FROM branch_stock JOIN skus USING (sku_id) JOIN shoe_models USING (model_id)
    QUALIFY quantity = max(quantity) OVER ()
)
SELECT min(name) AS model, list({'size': size, 'color': color} ORDER BY size, color) AS variants,
       to_json(list({'Talla': size, 'Color': color} ORDER BY size, color))::VARCHAR
           AS variants_json,
       sum(quantity)::BIGINT AS stock
FROM full_shelves ANTI JOIN moving USING (sku_id)
GROUP BY lower(strip_accents(name))
