SELECT count(DISTINCT customer_id) AS buyers,
       {{sum(total) over count(DISTINCT customer_id) to 6}}::DECIMAL(20, 6) AS average_spend
FROM receipts WHERE total IS NOT NULL
