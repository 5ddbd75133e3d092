WITH bands AS (
    SELECT area, year, age // 5 * 5 AS band, sum(if(sex = 'M', population, 0))::BIGINT AS males,
           sum(if(sex = 'F', population, 0))::BIGINT AS females
    FROM {{census_harmonize}} GROUP BY ALL
)
SELECT *, (males + females) / nullif(sum(males + females) OVER (PARTITION BY area, year), 0)
    AS share,
       100 * males / nullif(females, 0) AS sex_ratio
FROM bands
