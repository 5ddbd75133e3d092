WITH sales AS (
    SELECT customer_id, total, sale_date,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM receipts JOIN shoppers USING (customer_id)
    WHERE sale_date <= DATE '2025-12-31'
), grid AS (
    SELECT *, unnest(range(date_diff('month', cohort, DATE '2025-12-01') + 1))::INT AS months_since
    FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
)
SELECT cohort, months_since, cohort_size, count(DISTINCT customer_id) AS active,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM grid
LEFT JOIN (SELECT *, date_diff('month', cohort, sale_date) AS months_since FROM sales)
    USING (cohort, months_since)
GROUP BY cohort, months_since, cohort_size
