SELECT color_id, sum(quantity)::BIGINT AS units,
       {{100 * sum(quantity) over SELECT sum(quantity) FROM receipt_lines to 2}}::DECIMAL(20, 2)
           AS share_pct
FROM receipt_lines JOIN skus USING (sku_id)
GROUP BY 1
