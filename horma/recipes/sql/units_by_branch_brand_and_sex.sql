SELECT branch_id, brand_id, sex, sum(quantity)::BIGINT AS units
FROM receipt_lines JOIN receipts USING (sale_id) JOIN sellers USING (seller_id)
JOIN shoppers USING (customer_id) JOIN skus USING (sku_id) JOIN shoe_models USING (model_id)
GROUP BY ALL
