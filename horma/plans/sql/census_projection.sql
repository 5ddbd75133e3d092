WITH RECURSIVE counted AS (
    SELECT area, sex, year, least(age // 10 * 10, 80) AS band, sum(population)::DOUBLE AS people
    FROM {{census_harmonize}}
    WHERE year IN (2010, 2020) GROUP BY ALL
), pyramids AS (
    SELECT area, sex, band, sum(if(year = 2010 AND band = seen, people, 0)) AS earlier,
           sum(if(year = 2020 AND band = seen, people, 0)) AS later
    FROM (SELECT * RENAME (band AS seen), unnest(range(0, 90, 10))::INT AS band FROM counted)
    GROUP BY ALL HAVING count(DISTINCT year) = 2
), flows (target, band) AS (
    VALUES (0, 10), (0, 20), (0, 30), (10, 0), (20, 10), (30, 20), (40, 30), (50, 40), (60, 50),
           (70, 60), (80, 70), (80, 80)
), ratios AS (
    SELECT area, sex, band AS target, coalesce(later / nullif(came_from, 0), 0) AS ratio
    FROM pyramids JOIN (
        SELECT area, sex, target AS band, sum(earlier) AS came_from
        FROM pyramids JOIN flows USING (band) GROUP BY 1, 2, 3
    ) USING (area, sex, band)
), decades AS (
    SELECT area, sex, 2020 AS year, band, later AS population FROM pyramids
    UNION ALL
    SELECT area, sex, year + 10, target, ratio * sum(population)
    FROM decades JOIN flows USING (band) JOIN ratios USING (area, sex, target)
    WHERE year < 2050
    GROUP BY area, sex, year, target, ratio
)
SELECT * FROM decades WHERE year > 2020
