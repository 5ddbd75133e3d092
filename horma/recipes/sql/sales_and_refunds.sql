SELECT sale_id, if(total < 0, 'refund', 'sale') AS kind FROM receipts
