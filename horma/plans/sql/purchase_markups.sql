WITH shares AS (
    SELECT model_id,
           {{100 * sum(quantity) over SELECT sum(quantity) FROM receipt_lines to 2}} || '%'
               AS sales_share
    FROM receipt_lines JOIN skus USING (sku_id)
    GROUP BY 1
)
SELECT order_id, stock_id, model_id, name AS model, unit_cost, list_price,
       {{100 * (list_price - unit_cost) over unit_cost to 6}}::DECIMAL(20, 6) AS markup_pct,
       sales_share
FROM purchase_lines JOIN branch_stock USING (stock_id) JOIN skus USING (sku_id)
JOIN shoe_models USING (model_id) JOIN shares USING (model_id)
