SELECT sku_id, model_id, size, color FROM skus
WHERE sku_id NOT IN (SELECT sku_id FROM receipt_lines)
