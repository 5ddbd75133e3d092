SELECT * EXCLUDE (revenue),
       CASE WHEN first_sale >= DATE '2025-12-01' THEN 'inserted'
            WHEN last_sale < DATE '2025-12-01' THEN 'kept' ELSE 'updated' END AS action
FROM {{stream_product_sales_stats}}
