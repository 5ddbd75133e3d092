SELECT state_code, municipality_code, count(DISTINCT customer_id) AS buyers,
       sum(total)::DECIMAL(30, 2) AS revenue
FROM receipts JOIN shoppers USING (customer_id) JOIN neighborhoods USING (neighborhood_id)
GROUP BY ALL
