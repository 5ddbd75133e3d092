SELECT customer_id, (DATE '2025-12-31' - max(sale_date))::INT AS recency_days,
       count(*) AS frequency,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS spend
FROM shoppers JOIN receipts USING (customer_id)
WHERE sale_date <= DATE '2025-12-31'
GROUP BY 1
