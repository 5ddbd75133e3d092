SELECT year(sale_date)::INT AS year, seller_id, sum(total)::DECIMAL(20, 2) AS revenue
FROM receipts GROUP BY ALL
