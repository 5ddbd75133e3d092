WITH this_year AS (SELECT * FROM {{seller_months}} WHERE year(month) = 2025)
SELECT strftime(month, '%b') AS month, seller_id,
       concat_ws(' ', first_name, surname1, surname2) AS seller, revenue
FROM this_year JOIN sellers USING (seller_id)
WHERE revenue IN (SELECT max(revenue) FROM this_year GROUP BY month)
