SELECT order_id, status AS status_before, coalesce(arg_max(listed_status, seq), status) AS status,
       count(seq) AS updates, max(seq) AS last_seq
FROM purchase_orders LEFT JOIN {{valid_status_updates}} USING (order_id)
GROUP BY order_id, purchase_orders.status
