SELECT sale_id, sku_id, {{subtotal over quantity to 6}}::DECIMAL(20, 6) AS price_per_pair
FROM receipt_lines
