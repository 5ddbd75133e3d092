WITH counted AS (
    SELECT count(*) FILTER (sales > 1 AND customer_id IN (SELECT customer_id FROM shoppers))
               AS repeat_customers,
           count(*) AS buyers
    FROM (SELECT customer_id, count(*) AS sales FROM receipts GROUP BY 1)
)
SELECT *, {{100 * repeat_customers over buyers to 4}}::DECIMAL(7, 4) AS repeat_pct FROM counted
