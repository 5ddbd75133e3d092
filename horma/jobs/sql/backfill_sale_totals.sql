SELECT sale_id, sale_date, coalesce(total, line_total)::DECIMAL(10, 2) AS total,
       CASE WHEN receipts.total IS NOT NULL THEN 'stored' WHEN line_total IS NOT NULL THEN 'filled'
            ELSE 'missing' END AS origin
FROM receipts
LEFT JOIN (SELECT * FROM {{line_totals}} WHERE abs(line_total) < 100000000) USING (sale_id)
