SELECT * FROM (
    SELECT * FROM {{valid_status_updates}}
    QUALIFY plain_status = 'confirmado' AND 'pendiente' =
        lag(plain_status, 1, lower(stored_status)) OVER (PARTITION BY order_id ORDER BY seq)
)
JOIN (SELECT order_id, stock_id, quantity AS delta FROM purchase_lines) USING (order_id)
