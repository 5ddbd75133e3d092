WITH loaded AS MATERIALIZED (
    SELECT * FROM {{dump_rows}} WHERE fate = 'loaded'
), spend AS (
    SELECT compared_fields[5] AS row_key, sum(fields[4]::DECIMAL(10, 2)) AS total_spend
    FROM loaded WHERE table_name = 'ventas' AND fields[4] IS NOT NULL GROUP BY 1
)
SELECT person.fields[1]::BIGINT AS customer_id,
       array_to_string(person.fields[2:4], ' ') AS customer,
       land.fields[2] AS state, town.fields[2] AS municipality,
       total_spend::DECIMAL(20, 2) AS total_spend
FROM spend
JOIN loaded AS person ON person.table_name = 'clientes' AND person.row_key = spend.row_key
JOIN loaded AS home ON home.table_name = 'direcciones' AND home.row_key = person.compared_fields[6]
JOIN loaded AS ward ON ward.table_name = 'colonias' AND ward.row_key = home.compared_fields[5]
LEFT JOIN loaded AS town ON town.table_name = 'municipios'
    AND town.row_key = ward.compared_fields[4]
LEFT JOIN loaded AS land ON land.table_name = 'estados' AND land.row_key = town.compared_fields[3]
WHERE total_spend * (SELECT count(*) FROM spend) > (SELECT sum(total_spend) FROM spend)
