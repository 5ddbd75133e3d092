SELECT sale_date, sale_time, sale_id,
       row_number() OVER (ORDER BY sale_date, sale_time, sale_id) AS invoice_no
FROM receipts
