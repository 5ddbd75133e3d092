WITH days AS (
    SELECT sku_id, sale_date - lag(sale_date) OVER history AS gap,
           sale_date - (row_number() OVER history)::INT AS run
    FROM (
        SELECT DISTINCT sku_id, sale_date FROM receipt_lines JOIN receipts USING (sale_id)
        WHERE quantity > 0 AND sale_date <= DATE '2025-12-31'
    )
    WINDOW history AS (PARTITION BY sku_id ORDER BY sale_date)
)
SELECT sku_id, count(*) AS sale_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INT AS longest_gap, max(streak)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY sku_id, run) AS streak FROM days)
GROUP BY 1
