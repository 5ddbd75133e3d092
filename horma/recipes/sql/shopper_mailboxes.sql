SELECT customer_id, ext_no || '-' || int_no AS mailbox FROM shoppers
