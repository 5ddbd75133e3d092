SELECT customer_id, street, ext_no FROM shoppers WHERE coalesce(int_no, '') = ''
