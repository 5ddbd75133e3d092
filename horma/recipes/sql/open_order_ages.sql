SELECT order_id, (DATE '2025-12-31' - order_date)::INT AS days_open
FROM purchase_orders WHERE lower(status) NOT IN ('recibido', 'cancelado')
