SELECT sale_id, total, round(total)::DECIMAL(9, 0) AS whole_pesos FROM receipts
