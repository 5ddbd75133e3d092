SELECT (row_number() OVER (ORDER BY markup_pct NULLS FIRST, order_id, stock_id))::INT AS position, *
FROM {{purchase_markups}}
QUALIFY position <= 10
