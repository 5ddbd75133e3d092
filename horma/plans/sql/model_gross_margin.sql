WITH prices AS (
    SELECT sku_id, order_date, first(unit_cost ORDER BY order_id DESC, stock_id DESC) AS unit_cost
    FROM purchase_lines JOIN purchase_orders USING (order_id) JOIN branch_stock USING (stock_id)
    WHERE lower(status) <> 'cancelado'
    GROUP BY ALL
), sold AS (
    SELECT * FROM receipt_lines JOIN receipts USING (sale_id) JOIN skus USING (sku_id)
), models AS (
    SELECT model_id, sum(subtotal)::DECIMAL(20, 2) AS revenue,
           count(*) - count(unit_cost) AS uncosted_lines,
           sum(if(unit_cost IS NULL, 0, subtotal))::DECIMAL(20, 2) AS costed_revenue,
           coalesce(sum(quantity::HUGEINT * unit_cost), 0)::DECIMAL(30, 2) AS cost
    FROM sold ASOF LEFT JOIN prices ON sold.sku_id = prices.sku_id AND sale_date >= order_date
    GROUP BY 1
)
SELECT *, {{100 * (costed_revenue - cost) over costed_revenue to 2}}::DECIMAL(20, 2) AS margin_pct
FROM models
