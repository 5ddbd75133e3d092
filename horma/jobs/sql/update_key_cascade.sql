SELECT sku_id AS old_sku_id,
       row_number() OVER (ORDER BY model_id, size, color_id, sku_id) + greatest(
           (SELECT max(sku_id) FROM skus), (SELECT max(sku_id) FROM branch_stock),
           (SELECT max(sku_id) FROM receipt_lines)
       ) AS new_sku_id,
       (SELECT count(*) FROM branch_stock WHERE sku_id = skus.sku_id) AS stock_rows,
       (SELECT count(*) FROM receipt_lines WHERE sku_id = skus.sku_id) AS line_count,
       (SELECT coalesce(sum(quantity), 0) FROM receipt_lines WHERE sku_id = skus.sku_id)::BIGINT
           AS units_sold
FROM skus
