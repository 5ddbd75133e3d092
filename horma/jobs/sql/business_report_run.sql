SELECT report, DATE '2025-12-31' AS as_of, row_count
FROM (VALUES
    ('above_average_customers', (SELECT count(*) FROM {{above_average_customers}})),
    ('supplier_cancellations', (SELECT count(*) FROM {{supplier_cancellations}})),
    ('monthly_top_sellers', (SELECT count(*) FROM {{monthly_top_sellers}})),
    ('repeat_customer_rate', (SELECT count(*) FROM {{repeat_customer_rate}})),
    ('dead_stock', (SELECT count(*) FROM {{dead_stock}})),
    ('multi_branch_customers', (SELECT count(*) FROM {{multi_branch_customers}})),
    ('churn_risk_customers', (SELECT count(*) FROM {{churn_risk_customers}})),
    ('overstock_by_size', (SELECT count(*) FROM {{overstock_by_size}})),
    ('top_product_attributes', (SELECT count(*) FROM {{top_product_attributes}})),
    ('highest_markup', (SELECT count(*) FROM {{highest_markup}})),
    ('lowest_markup', (SELECT count(*) FROM {{lowest_markup}})),
    ('customers_by_municipality', (SELECT count(*) FROM {{customers_by_municipality}})),
    ('customers_outside_branch_areas', (SELECT count(*) FROM {{customers_outside_branch_areas}}))
) AS counts (report, row_count)
