WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(strip_accents(email)) AS contact
    FROM shoppers WHERE email <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || phone FROM shoppers WHERE phone NOT IN ('', '0000000000')
), reachable AS (
    SELECT customer_id, customer_id AS other_id FROM shoppers
    UNION
    SELECT reachable.customer_id, there.customer_id
    FROM reachable JOIN contacts AS here ON here.customer_id = other_id
    JOIN contacts AS there USING (contact)
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1
