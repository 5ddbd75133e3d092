WITH sizes AS (
    SELECT size_id, if(units_sold IS NULL, NULL, label) AS size, units_sold::BIGINT AS units_sold,
           stock::BIGINT AS stock, {{stock over units_sold to 2}}::DECIMAL(20, 2) AS ratio
    FROM (SELECT size_id, min(size) AS label FROM skus GROUP BY 1)
    JOIN (
        SELECT size_id, sum(quantity) AS stock FROM branch_stock JOIN skus USING (sku_id) GROUP BY 1
    ) USING (size_id)
    LEFT JOIN (
        SELECT size_id, sum(quantity) AS units_sold
        FROM receipt_lines JOIN skus USING (sku_id) GROUP BY 1
    ) USING (size_id)
)
SELECT *, CASE WHEN ratio > 5 THEN 'ALTO RIESGO' WHEN ratio <= 5 THEN 'BAJO RIESGO'
               ELSE 'SIN DATOS' END AS risk
FROM sizes
