SELECT sale_id, sku_id, quantity, subtotal, sale_date, customer_id, seller_id,
       model_id, size, color, shoe_models.name AS model, brand, list_price, branch_id, branch,
       municipality_code, municipality, state_code, state,
       strftime(sale_date, '%Y-%m') AS sale_month
FROM receipt_lines
JOIN receipts USING (sale_id)
LEFT JOIN skus USING (sku_id)
LEFT JOIN shoe_models USING (model_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN shoppers USING (customer_id)
LEFT JOIN neighborhoods USING (neighborhood_id)
