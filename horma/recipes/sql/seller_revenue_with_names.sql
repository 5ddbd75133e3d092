SELECT seller_id, concat_ws(' ', first_name, surname1, surname2) AS seller, branch,
       sum(total)::DECIMAL(20, 2) AS revenue
FROM sellers JOIN receipts USING (seller_id) GROUP BY ALL
