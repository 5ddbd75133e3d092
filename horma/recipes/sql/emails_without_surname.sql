SELECT customer_id, surname1, email FROM shoppers
WHERE NOT contains(lower(strip_accents(email)), lower(strip_accents(trim(surname1, ' '))))
