SELECT seller_id, branch, municipality, state
FROM sellers JOIN neighborhoods ON branch_neighborhood_id = neighborhood_id
