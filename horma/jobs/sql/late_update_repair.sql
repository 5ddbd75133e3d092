SELECT stock_id, live.quantity AS live_quantity, replayed.quantity AS true_quantity,
       true_quantity - live_quantity AS correction
FROM {{stream_restock}} AS live JOIN {{restock_on_confirm}} AS replayed USING (stock_id)
WHERE correction <> 0
