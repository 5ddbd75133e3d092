WITH sold AS (
    SELECT branch_id, quantity, unnest(['Modelo', 'Talla', 'Color']) AS category,
           unnest([model_id, size_id, color_id]) AS id
    FROM receipt_lines JOIN skus USING (sku_id) JOIN receipts USING (sale_id)
    JOIN sellers USING (seller_id)
), ranked AS (
    SELECT branch_id, category, id, sum(quantity)::BIGINT AS units,
           (rank() OVER (PARTITION BY branch_id, category ORDER BY units DESC))::INT AS units_rank,
           sum(units) OVER (PARTITION BY branch_id, category) AS whole
    FROM sold GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (whole), {{100 * units over whole to 2}}::DECIMAL(20, 2) AS share_pct
FROM ranked WHERE units_rank <= 5
