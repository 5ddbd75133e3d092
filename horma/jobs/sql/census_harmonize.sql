WITH ages AS (
    SELECT *, age_label - if(year = 2020, 1, 0) AS age FROM {{ingest_census_csv}}
    WHERE age BETWEEN 0 AND 100
    QUALIFY line_no = min(line_no) OVER (PARTITION BY area, year, age)
)
SELECT area, year, age, unnest(['M', 'F']) AS sex, unnest([males, females]) AS population FROM ages
