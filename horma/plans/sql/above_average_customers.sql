WITH spend AS (
    SELECT customer_id, sum(total) AS total_spend FROM receipts WHERE total IS NOT NULL GROUP BY 1
)
SELECT customer_id, concat_ws(' ', first_name, surname1, surname2) AS customer, state, municipality,
       total_spend::DECIMAL(20, 2) AS total_spend
FROM spend JOIN shoppers USING (customer_id) JOIN neighborhoods USING (neighborhood_id)
WHERE total_spend * (SELECT count(*) FROM spend) > (SELECT sum(total_spend) FROM spend)
