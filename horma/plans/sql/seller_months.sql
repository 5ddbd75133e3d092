SELECT date_trunc('month', sale_date)::DATE AS month, seller_id, branch_id, count(*) AS sales,
       sum(total)::DECIMAL(20, 2) AS revenue
FROM receipts JOIN sellers USING (seller_id)
WHERE total IS NOT NULL
GROUP BY ALL
