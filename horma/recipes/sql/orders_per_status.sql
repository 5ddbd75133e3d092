SELECT listed_status AS status, count(order_id) AS orders
FROM {{order_statuses}} LEFT JOIN purchase_orders ON lower(status) = plain_status
GROUP BY 1
