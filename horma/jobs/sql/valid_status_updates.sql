SELECT seq, order_id, listed_status, plain_status, status AS stored_status, changed_at, arrived_at,
       actor, seq < max(seq) OVER (PARTITION BY order_id ORDER BY arrived_at, seq) AS stale
FROM (SELECT DISTINCT * FROM row_updates)
JOIN purchase_orders USING (order_id)
JOIN {{order_statuses}} ON plain_status = lower(new_status)
