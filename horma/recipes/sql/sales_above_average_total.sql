SELECT sale_id, total FROM receipts QUALIFY total * count(total) OVER () > sum(total) OVER ()
