SELECT sale_id,
       CASE WHEN sale_date IS NULL THEN 'no_receipt' WHEN lines IS NULL THEN 'no_lines'
            WHEN total IS NULL THEN 'null_total' WHEN total <> line_total THEN 'mismatch'
       END AS problem,
       total, coalesce(lines, 0) AS line_count, line_total,
       (total - line_total)::DECIMAL(21, 2) AS difference
FROM receipts FULL JOIN {{line_totals}} USING (sale_id)
WHERE problem IS NOT NULL
