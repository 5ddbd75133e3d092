SELECT seller_id, count(*) AS sales, count(total) AS with_total FROM receipts GROUP BY 1
