SELECT area, age // 5 * 5 AS band, sex,
       (sum(population) FILTER (year = 2010))::BIGINT AS population_2010,
       (sum(population) FILTER (year = 2020))::BIGINT AS population_2020,
       population_2020 - population_2010 AS change,
       100 * change / nullif(population_2010, 0) AS change_pct
FROM {{census_harmonize}}
WHERE year IN (2010, 2020)
GROUP BY 1, 2, 3
