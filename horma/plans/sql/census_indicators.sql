WITH ages AS (
    SELECT area, year, age, population AS people,
           sum(population) OVER (PARTITION BY area, year ORDER BY age) AS so_far,
           sum(population) OVER (PARTITION BY area, year) AS everyone
    FROM {{census_harmonize}}
)
SELECT area, year, sum(people)::BIGINT AS population,
       min(age) FILTER (everyone > 0 AND 2 * so_far >= everyone) AS median_age,
       100 * sum(if(age < 15 OR age >= 65, people, 0))
           / nullif(sum(if(age BETWEEN 15 AND 64, people, 0)), 0) AS dependency_ratio,
       100 * sum(if(age >= 65, people, 0)) / nullif(sum(if(age < 15, people, 0)), 0)
           AS ageing_index,
       500 * sum(if(age IN (25, 30, 35, 40, 45, 50, 55, 60), people, 0))
           / nullif(sum(if(age BETWEEN 23 AND 62, people, 0)), 0) AS heaping_index
FROM ages GROUP BY 1, 2
