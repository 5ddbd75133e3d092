SELECT customer_id, municipality_code FROM shoppers JOIN neighborhoods USING (neighborhood_id)
WHERE municipality_code NOT IN ('09010', '09017')
