WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM receipts WHERE sale_date <= DATE '2025-12-31'
), spells AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY sale_date) AS spell
    FROM gaps
)
SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS sales,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS spend,
       CASE WHEN spell < max(spell) OVER (PARTITION BY customer_id) THEN 'returned'
            WHEN DATE '2025-12-31' - last_sale > 90 THEN 'lapsed' ELSE 'active' END AS outcome
FROM spells GROUP BY customer_id, spell
