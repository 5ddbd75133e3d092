SELECT customer_id, first_name || ' ' || surname1 AS customer, max(sale_date) AS last_purchase,
       (DATE '2025-12-31' - max(sale_date))::INT AS days_since
FROM shoppers JOIN receipts USING (customer_id)
GROUP BY 1, 2 HAVING days_since > 90
