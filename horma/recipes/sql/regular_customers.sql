SELECT customer_id, count(*) AS sales FROM receipts GROUP BY 1 HAVING sales >= 12
