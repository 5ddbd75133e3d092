SELECT customer_id, first_name || ' ' || surname1 || ' ' || surname2 AS customer,
       street || ' ' || ext_no || coalesce(' ' || int_no, '') AS street_line
FROM shoppers
