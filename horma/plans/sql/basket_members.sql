SELECT DISTINCT sale_id, model_id FROM receipt_lines JOIN skus USING (sku_id) WHERE quantity > 0
