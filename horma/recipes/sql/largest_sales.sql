SELECT sale_id, sale_date, total FROM receipts ORDER BY total DESC NULLS LAST, sale_id LIMIT 10
