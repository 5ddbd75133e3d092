SELECT branch_id, sale_date, count(*) AS sales, count(*) - count(total) AS missing_totals,
       sum(total)::DECIMAL(20, 2) AS revenue, max(total) AS largest_sale
FROM receipts JOIN sellers USING (seller_id)
GROUP BY ALL
