SELECT receipts.*, coalesce(lines, []) AS lines
FROM receipts LEFT JOIN (
    SELECT sale_id, list(struct_pack(sku_id, quantity, subtotal) ORDER BY sku_id) AS lines
    FROM receipt_lines GROUP BY sale_id
) USING (sale_id)
