SELECT count(*) AS lines, sum(quantity)::BIGINT AS units, sum(subtotal)::DECIMAL(20, 2) AS revenue
FROM receipt_lines
