SELECT seller_id, branch_id, sum(total)::DECIMAL(20, 2) AS revenue
FROM receipts JOIN sellers USING (seller_id)
GROUP BY 1, 2
WINDOW colleagues AS (PARTITION BY branch_id)
QUALIFY revenue * count(revenue) OVER colleagues > sum(revenue) OVER colleagues
