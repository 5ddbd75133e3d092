WITH sold AS (
    SELECT * FROM skus LEFT JOIN receipt_lines USING (sku_id) LEFT JOIN shoe_models USING (model_id)
), totals AS (
    SELECT 'Modelo' AS category, model_id AS id, min(name) AS name, sum(quantity) AS units
    FROM sold GROUP BY 2
    UNION ALL SELECT 'Talla', size_id, min(size)::VARCHAR, sum(quantity) FROM sold GROUP BY 2
    UNION ALL SELECT 'Color', color_id, min(color), sum(quantity) FROM sold GROUP BY 2
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY units DESC, id)::INT AS place,
       id, name, units::BIGINT AS units,
       {{100 * units over SELECT sum(quantity) FROM receipt_lines to 2}}::DECIMAL(20, 2)
           AS share_pct
FROM totals
WHERE name IS NOT NULL AND units IS NOT NULL
QUALIFY place <= 5
