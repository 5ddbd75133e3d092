SELECT sale_id, seller_id, branch_id, total FROM receipts JOIN sellers USING (seller_id)
