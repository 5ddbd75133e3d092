SELECT * REPLACE (
    if(lower(status) = 'pendiente' AND DATE '2025-12-31' - order_date >= 365, 'Cancelado', status)
        AS status
)
FROM purchase_orders
