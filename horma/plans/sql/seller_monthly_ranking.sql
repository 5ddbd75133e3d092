WITH months AS {{seller_months}}
SELECT now.*,
       rank() OVER (PARTITION BY now.month ORDER BY now.revenue DESC) AS chain_rank,
       rank() OVER (PARTITION BY now.month, now.branch_id ORDER BY now.revenue DESC) AS branch_rank,
       (now.revenue - earlier.revenue)::DECIMAL(21, 2) AS revenue_change
FROM months AS now
LEFT JOIN months AS earlier
    ON earlier.seller_id = now.seller_id AND earlier.month + INTERVAL 1 MONTH = now.month
