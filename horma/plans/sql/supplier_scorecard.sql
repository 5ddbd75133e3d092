WITH counted AS (
    SELECT supplier_id, count(*) AS orders,
           count(*) FILTER (lower(status) = 'cancelado') AS cancelled
    FROM purchase_orders GROUP BY 1
), bought AS (
    SELECT supplier_id, sum(line.quantity) AS pairs, count(DISTINCT sku_id) AS products,
           sum(line.quantity::HUGEINT * unit_cost) AS paid
    FROM purchase_orders JOIN purchase_lines AS line USING (order_id)
    LEFT JOIN branch_stock USING (stock_id)
    WHERE lower(status) <> 'cancelado'
    GROUP BY 1
)
SELECT counted.*, {{100 * cancelled over orders to 2}}::DECIMAL(5, 2) AS cancelled_pct,
       coalesce(pairs, 0)::BIGINT AS units, coalesce(paid, 0)::DECIMAL(30, 2) AS spend,
       coalesce(products, 0) AS sku_count
FROM counted LEFT JOIN bought USING (supplier_id)
