SELECT sale_id, count(*) AS lines, sum(subtotal)::DECIMAL(20, 2) AS line_total
FROM receipt_lines GROUP BY 1
