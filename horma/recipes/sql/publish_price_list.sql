SELECT sku_id, name AS model, size, color, list_price FROM skus JOIN shoe_models USING (model_id)
