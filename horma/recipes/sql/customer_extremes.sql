SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       min(total) AS smallest, max(total) AS largest
FROM receipts GROUP BY 1
