WITH branches AS (
    SELECT branch_id, min(branch) AS name FROM sellers GROUP BY 1
), visits AS (
    SELECT *, branch_id = min(branch_id) OVER (PARTITION BY customer_id, lower(strip_accents(name)))
                  AS shown
    FROM (SELECT DISTINCT customer_id, branch_id FROM receipts JOIN sellers USING (seller_id))
    JOIN branches USING (branch_id)
)
SELECT customer_id, concat_ws(' ', first_name, surname1, surname2) AS customer,
       count(*) AS branch_count,
       string_agg(name, '; ' ORDER BY branch_id) FILTER (shown) AS branch_names
FROM visits JOIN shoppers USING (customer_id)
GROUP BY 1, 2 HAVING count(*) > 1
