WITH inhabitants AS (
    SELECT area[1:2] AS state_code, sex, age // 10 * 10 AS band,
           sum(population)::BIGINT AS population
    FROM {{census_harmonize}}
    WHERE year = 2020 GROUP BY ALL
), residents AS (
    SELECT customer_id, state_code, upper(sex) AS sex, (2025 - year(birth_date)) // 10 * 10 AS band
    FROM shoppers JOIN neighborhoods USING (neighborhood_id)
    WHERE 2025 - year(birth_date) BETWEEN 0 AND 100
)
SELECT inhabitants.*, count(customer_id) AS customers,
       1000 * count(customer_id) / nullif(population, 0) AS per_thousand
FROM inhabitants LEFT JOIN residents USING (state_code, sex, band)
GROUP BY 1, 2, 3, 4
