SELECT customer_id,
       street || ' ' || ext_no || coalesce(' Int.' || nullif(int_no, ''), '') || ', ' || name
           || ', CP ' || postal_code || ', ' || municipality || ', ' || state AS address
FROM (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM receipts)
LEFT JOIN shoppers USING (customer_id)
LEFT JOIN neighborhoods USING (neighborhood_id)
