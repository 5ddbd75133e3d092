WITH sold AS (
    SELECT sku_id, count(quantity) AS lines,
           coalesce(sum(quantity) FILTER (DATE '2025-12-31' - sale_date < 180), 0)::BIGINT
               AS recent_units
    FROM skus
    LEFT JOIN (SELECT * FROM receipt_lines JOIN receipts USING (sale_id) WHERE quantity > 0)
        USING (sku_id)
    GROUP BY 1
), ranked AS (
    SELECT *, sum(recent_units) OVER () AS whole,
           (whole - sum(recent_units) OVER (ORDER BY recent_units))::BIGINT AS units_ahead
    FROM sold
)
SELECT sku_id, recent_units, units_ahead,
       CASE WHEN lines = 0 THEN 'never_sold' WHEN recent_units = 0 THEN 'extinct'
            WHEN 100 * units_ahead < 80 * whole THEN 'A'
            WHEN 100 * units_ahead < 95 * whole THEN 'B'
            ELSE 'C' END AS demand_class
FROM ranked
