WITH movements AS (
    SELECT seq, stock_id, 'restock' AS cause, delta AS amount, changed_at, actor
    FROM {{restocks_as_made}}
    UNION ALL
    SELECT DISTINCT seq, stock_id, 'count', new_quantity, changed_at, actor
    FROM row_updates WHERE order_id IS NULL AND new_quantity IS NOT NULL
), stretches AS (
    SELECT *, count(*) FILTER (cause = 'count') OVER (PARTITION BY stock_id ORDER BY seq) AS counts
    FROM movements JOIN branch_stock USING (stock_id)
), entries AS (
    SELECT *, (if(counts = 0, quantity, 0)
               + sum(amount) OVER (PARTITION BY stock_id, counts ORDER BY seq))::BIGINT AS reached
    FROM stretches
)
SELECT seq, stock_id AS record_id, cause, changed_at AS event_time,
       lag(reached, 1, quantity) OVER (PARTITION BY stock_id ORDER BY seq) AS old_quantity,
       reached AS new_quantity,
       printf('Inventario actualizado. Cantidad cambió de%d a %d en sucursal %d',
              old_quantity, new_quantity, branch_id) AS description,
       actor
FROM entries
