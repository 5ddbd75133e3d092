WITH areas AS (
    SELECT state_code, municipality_code, count(*) AS customers,
           municipality_code IN (
               SELECT municipality_code FROM neighborhoods
               WHERE neighborhood_id IN (SELECT branch_neighborhood_id FROM sellers)
           ) AS has_branch
    FROM shoppers JOIN neighborhoods USING (neighborhood_id)
    GROUP BY 1, 2
), states AS (
    SELECT state_code, sum(customers) AS everyone,
           sum(customers) FILTER (NOT has_branch) AS unserved
    FROM areas GROUP BY 1
)
SELECT areas.*, {{100 * customers over everyone to 2}}::DECIMAL(5, 2) AS state_pct,
       if(has_branch, NULL, {{100 * customers over unserved to 2}})::DECIMAL(5, 2) AS unserved_pct
FROM areas JOIN states USING (state_code)
