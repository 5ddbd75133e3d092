SELECT sku_id, sum(greatest(quantity, 0))::BIGINT AS sold,
       (-sum(least(quantity, 0)))::BIGINT AS returned
FROM receipt_lines GROUP BY 1
