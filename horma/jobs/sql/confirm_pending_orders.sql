SELECT order_id, stock_id, order_date, 'Confirmado' AS status, ordered,
       on_hand::BIGINT AS on_hand_before,
       (on_hand + sum(ordered) OVER (PARTITION BY stock_id))::BIGINT AS on_hand_after
FROM {{purchase_order_stock}} AS stored
WHERE lower(stored.status) = 'pendiente'
