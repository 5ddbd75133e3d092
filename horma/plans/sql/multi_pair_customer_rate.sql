WITH bought AS (
    SELECT unnest([strftime(sale_date, '%Y'), 'all']) AS period, customer_id, quantity
    FROM receipts LEFT JOIN receipt_lines USING (sale_id)
), kept AS (
    SELECT period, customer_id, sum(quantity) AS pairs FROM bought GROUP BY ALL
    UNION ALL SELECT 'all', NULL, NULL
), counted AS (
    SELECT period, count(customer_id) AS buyers, count(*) FILTER (pairs > 1) AS multi_pair_buyers
    FROM kept GROUP BY 1
)
SELECT *, {{100 * multi_pair_buyers over buyers to 4}}::DECIMAL(7, 4) AS multi_pair_pct FROM counted
