WITH starts AS (
    SELECT order_id, NULL AS seq, status, NULL AS valid_from FROM purchase_orders
    UNION ALL
    SELECT order_id, seq, listed_status, changed_at FROM {{valid_status_updates}}
    QUALIFY plain_status
        <> lag(plain_status, 1, lower(stored_status)) OVER (PARTITION BY order_id ORDER BY seq)
)
SELECT order_id, (row_number() OVER history - 1)::INT AS version, status, valid_from,
       lead(valid_from) OVER history AS valid_to,
       date_sub('second', valid_from, valid_to) AS duration_seconds
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)
