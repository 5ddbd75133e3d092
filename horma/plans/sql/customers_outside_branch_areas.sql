WITH residents AS (
    SELECT municipality_code, state_code FROM shoppers JOIN neighborhoods USING (neighborhood_id)
    WHERE municipality_code NOT IN ('09010', '09017')
)
SELECT municipality_code, municipality, customers,
       {{customers over SELECT count(*) FROM residents WHERE state_code = '09' to 2}} || '%'
           AS share
FROM {{customers_by_municipality}}
WHERE municipality_code IN (SELECT municipality_code FROM residents)
