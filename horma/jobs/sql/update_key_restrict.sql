WITH requests AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY customer_id) + greatest(
               (SELECT max(customer_id) FROM shoppers), (SELECT max(customer_id) FROM receipts)
           ) AS requested_id,
           (SELECT count(*) FROM receipts WHERE customer_id = shoppers.customer_id)
               AS blocking_sales
    FROM shoppers JOIN neighborhoods USING (neighborhood_id)
    WHERE state_code = '09'
)
SELECT *, if(blocking_sales = 0, requested_id, customer_id) AS final_id FROM requests
