WITH suppliers AS (
    SELECT supplier_id, count(DISTINCT order_id) AS placed, count(stock_id) AS lines,
           4 * count(DISTINCT order_id) FILTER (lower(status) = 'cancelado') > placed AS deleted
    FROM purchase_orders LEFT JOIN purchase_lines USING (order_id)
    GROUP BY 1
)
SELECT supplier_id, deleted, if(deleted, placed, 0) AS orders_deleted,
       if(deleted, lines, 0) AS lines_deleted, if(deleted, 0, placed) AS orders_left,
       if(deleted, 0, lines) AS lines_left
FROM suppliers
