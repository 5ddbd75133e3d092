SELECT *, {{100 * sold over bought to 2}}::DECIMAL(20, 2) AS sold_pct
FROM (
    SELECT (SELECT sum(quantity) FROM receipt_lines)::BIGINT AS sold,
           (SELECT sum(quantity) FROM purchase_lines)::BIGINT AS bought
)
