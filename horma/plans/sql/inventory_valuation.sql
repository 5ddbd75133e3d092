WITH shelves AS (
    SELECT stock_id, quantity AS on_hand FROM branch_stock WHERE quantity > 0
), layers AS (
    SELECT stock_id, order_date, unit_cost,
           least(quantity, quantity + on_hand::BIGINT - sum(quantity) OVER newest_first) AS taken
    FROM purchase_lines JOIN purchase_orders USING (order_id) JOIN shelves USING (stock_id)
    WHERE quantity > 0 AND lower(status) IN ('confirmado', 'en camino', 'recibido')
    WINDOW newest_first AS (PARTITION BY stock_id ORDER BY order_date DESC, order_id DESC)
    QUALIFY taken > 0
)
SELECT stock_id, on_hand, coalesce(sum(taken), 0)::BIGINT AS valued_units,
       on_hand - valued_units AS unvalued_units,
       coalesce(sum(taken * unit_cost), 0)::DECIMAL(30, 2) AS stock_value,
       min(order_date) AS oldest_order_date
FROM shelves LEFT JOIN layers USING (stock_id)
GROUP BY 1, 2
