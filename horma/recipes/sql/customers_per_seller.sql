SELECT seller_id, count(DISTINCT customer_id) AS customers FROM receipts GROUP BY 1
