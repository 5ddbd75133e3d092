SELECT * FROM receipt_lines
WHERE sale_id NOT IN (SELECT sale_id FROM receipts WHERE DATE '2025-12-31' - sale_date >= 730)
