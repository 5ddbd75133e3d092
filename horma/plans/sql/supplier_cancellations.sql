WITH counted AS (
    SELECT supplier_id, min(supplier) AS supplier, count(*) AS orders,
           count(*) FILTER (lower(status) = 'cancelado') AS cancelled,
           sum(quantity) FILTER (
               lower(status) = 'cancelado' AND order_date >= DATE '2025-12-31' - 180
           ) AS units
    FROM purchase_orders LEFT JOIN purchase_lines USING (order_id)
    GROUP BY 1
)
SELECT * EXCLUDE (units), {{100 * cancelled over orders to 2}} || '%' AS cancelled_pct,
       coalesce(units, 0)::BIGINT AS recent_units
FROM counted WHERE cancelled > 0
