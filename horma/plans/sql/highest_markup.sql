SELECT (row_number() OVER (ORDER BY markup_pct DESC NULLS LAST, order_id, stock_id))::INT
           AS position, *
FROM {{purchase_markups}}
QUALIFY position <= 10
