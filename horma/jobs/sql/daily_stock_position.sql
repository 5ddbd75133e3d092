WITH closes AS (
    SELECT changed_at::DATE AS day, max(max(seq)) OVER (ORDER BY changed_at::DATE) AS reached
    FROM row_updates GROUP BY changed_at::DATE
), stock AS (
    SELECT day, branch_id, coalesce(new_quantity, quantity) AS quantity
    FROM (FROM closes, branch_stock) AS shelves
    ASOF LEFT JOIN {{stock_count_audit}} AS log ON record_id = stock_id AND reached >= log.seq
), pending AS (
    SELECT day, orders.order_id
    FROM (FROM closes, purchase_orders) AS orders
    ASOF LEFT JOIN {{valid_status_updates}} AS steps
        ON steps.order_id = orders.order_id AND reached >= steps.seq
    WHERE coalesce(plain_status, lower(status)) = 'pendiente'
), on_order AS (
    SELECT day, branch_id, sum(purchase_lines.quantity) AS pairs
    FROM pending JOIN purchase_lines USING (order_id) JOIN branch_stock USING (stock_id)
    GROUP BY ALL
)
SELECT day, branch_id, sum(quantity)::BIGINT AS on_hand,
       count(*) FILTER (quantity <= 0) AS out_of_stock,
       coalesce(any_value(pairs), 0)::BIGINT AS pending
FROM stock LEFT JOIN on_order USING (day, branch_id)
GROUP BY day, branch_id
