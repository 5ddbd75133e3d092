WITH sold AS (
    SELECT * FROM skus LEFT JOIN receipt_lines USING (sku_id)
), attributes AS (
    SELECT 1 AS block, 'Modelo' AS category, model_id AS id, name, sum(quantity) AS units
    FROM sold JOIN shoe_models USING (model_id) GROUP BY ALL
    UNION ALL SELECT 3, 'Talla', size_id, min(size)::VARCHAR, sum(quantity) FROM sold GROUP BY ALL
    UNION ALL SELECT 5, 'Color', color_id, min(color), sum(quantity) FROM sold GROUP BY ALL
), shares AS (
    SELECT *, {{100 * units over SELECT sum(quantity) FROM receipt_lines to 2}} || '%' AS share
    FROM attributes WHERE units IS NOT NULL
), printed AS (
    SELECT block, row_number() OVER (PARTITION BY block ORDER BY share DESC, shares.id) AS place,
           category, id::VARCHAR AS id, name, units::VARCHAR AS units, share
    FROM shares QUALIFY place <= 5
    UNION ALL SELECT unnest([2, 4]), 1, '', '', '', '', ''
)
SELECT (row_number() OVER (ORDER BY block, place))::INT AS position, category, id, name, units,
       share
FROM printed
