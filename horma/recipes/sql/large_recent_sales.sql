SELECT sale_id, sale_date, total FROM receipts
WHERE DATE '2025-12-31' - sale_date BETWEEN 0 AND 179 AND total > 10000
