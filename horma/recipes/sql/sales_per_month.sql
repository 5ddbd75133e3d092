SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, count(*) AS sales
FROM receipts GROUP BY ALL
