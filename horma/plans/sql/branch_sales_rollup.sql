WITH sales AS (
    SELECT *, unnest([branch_id::VARCHAR, 'all']) AS branch_key
    FROM receipts JOIN sellers USING (seller_id)
    LEFT JOIN (SELECT sale_id, sum(quantity) AS pairs FROM receipt_lines GROUP BY 1) USING (sale_id)
), periods AS (
    SELECT *, unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all']) AS period
    FROM sales
)
SELECT branch_key, period, count(*) AS sales, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(pairs), 0)::BIGINT AS units
FROM periods GROUP BY ALL
