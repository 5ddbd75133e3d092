SELECT sale_date, count(*) AS sales, sum(total)::DECIMAL(20, 2) AS revenue
FROM receipts GROUP BY 1 HAVING sum(total) > 0
