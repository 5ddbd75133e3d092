WITH sold AS (
    SELECT model_id, list({'month': month(sale_date), 'pairs': quantity}) AS lines,
           sum(quantity)::BIGINT AS units
    FROM receipt_lines JOIN receipts USING (sale_id) JOIN skus USING (sku_id)
    WHERE quantity > 0 AND sale_date <= DATE '2025-12-31'
    GROUP BY 1
), months AS (
    SELECT model_id, units,
           [coalesce(list_sum([x.pairs FOR x IN lines IF x.month = n]), 0)::BIGINT
            FOR n IN range(1, 13)] AS monthly_units
    FROM sold
)
SELECT *, list_position(monthly_units, list_max(monthly_units)) AS peak_month,
       list_max([list_sum((monthly_units || monthly_units)[n:n + 2]) FOR n IN range(1, 13)]) / units
           AS peak_season_share
FROM months
