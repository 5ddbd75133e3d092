WITH entries AS (
    SELECT *, (quantity + sum(delta) OVER (PARTITION BY stock_id ORDER BY seq))::BIGINT AS reached
    FROM {{restocks_as_made}} JOIN branch_stock USING (stock_id)
)
SELECT seq, stock_id AS record_id, row_number() OVER (ORDER BY seq, stock_id) AS log_id,
       'inventario_sucursales' AS table_name, changed_at AS event_time,
       reached - delta AS old_quantity, reached AS new_quantity,
       printf('Inventario actualizado. Cantidad cambió de%d a %d en sucursal %d',
              old_quantity, new_quantity, branch_id) AS description,
       actor
FROM entries
