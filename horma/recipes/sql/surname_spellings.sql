SELECT min(surname1) AS surname, count(DISTINCT surname1) AS spellings, count(*) AS shoppers
FROM shoppers GROUP BY lower(strip_accents(surname1))
