SELECT sale_id, sale_date, customer_id FROM receipts
WHERE sale_id IN (SELECT sale_id FROM receipt_lines WHERE quantity < 0)
