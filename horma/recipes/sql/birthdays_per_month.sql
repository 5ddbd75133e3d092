SELECT monthname(birth_date) AS month, count(*) AS shoppers FROM shoppers GROUP BY 1
