SELECT sku_id, json_object('model_id', model_id, 'size', size, 'color', color)::VARCHAR AS document
FROM skus
