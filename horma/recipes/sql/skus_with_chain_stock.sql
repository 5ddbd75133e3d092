SELECT sku_id, model_id, sum(quantity)::BIGINT AS on_hand
FROM skus JOIN branch_stock USING (sku_id) GROUP BY ALL
