WITH balances AS (
    SELECT sku_id, branch_id, greatest(held, 0) - greatest(sold, 0) AS balance
    FROM (SELECT branch_id, sku_id, sum(quantity) AS held FROM branch_stock GROUP BY ALL)
    FULL JOIN {{branch_demand}} USING (branch_id, sku_id)
), queues AS (
    SELECT *,
           sum(abs(balance)) OVER (
               PARTITION BY sku_id, sign(balance) ORDER BY abs(balance) DESC, branch_id
           ) AS upto,
           upto - abs(balance) AS past
    FROM balances
)
SELECT sku_id, giver.branch_id AS from_branch_id, taker.branch_id AS to_branch_id,
       (least(giver.upto, taker.upto) - greatest(giver.past, taker.past))::BIGINT AS units
FROM queues AS giver JOIN queues AS taker USING (sku_id)
WHERE giver.balance > 0 AND taker.balance < 0 AND units > 0
