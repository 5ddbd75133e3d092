WITH members AS (SELECT *, count(*) OVER (PARTITION BY model_id) AS held FROM {{basket_members}})
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS baskets,
       count(*) / a.held AS confidence_a, count(*) / b.held AS confidence_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM members) / (a.held * b.held) AS lift
FROM members AS a JOIN members AS b ON a.sale_id = b.sale_id AND a.model_id < b.model_id
GROUP BY a.model_id, b.model_id, a.held, b.held
HAVING count(*) >= 5
