WITH residents AS (
    SELECT municipality_code, state_code FROM shoppers JOIN neighborhoods USING (neighborhood_id)
)
SELECT municipality_code, municipality, customers,
       {{customers over SELECT count(*) FROM residents WHERE state_code = '09' to 2}} || '%'
           AS share
FROM (SELECT municipality_code, count(*) AS customers FROM residents GROUP BY 1)
JOIN (SELECT municipality_code, min(municipality) AS municipality FROM neighborhoods GROUP BY 1)
    USING (municipality_code)
