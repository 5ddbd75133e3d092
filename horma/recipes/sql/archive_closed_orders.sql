SELECT * FROM purchase_orders WHERE lower(status) IN ('recibido', 'cancelado')
