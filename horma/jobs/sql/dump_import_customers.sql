WITH loaded AS MATERIALIZED (
    SELECT table_name, try_cast(fields[1] AS BIGINT) AS id, compared_fields AS f
    FROM {{dump_rows}} WHERE fate = 'loaded'
), next_ids AS MATERIALIZED (
    SELECT table_name, max(next_id) AS next_id FROM (
        SELECT unnest(['colonias', 'direcciones', 'clientes']) AS table_name, 1::BIGINT AS next_id
        UNION ALL SELECT table_name, id + 1 FROM loaded
        UNION ALL
        SELECT last_value(nullif(regexp_extract(line, '^CREATE TABLE `(\w+)`', 1), '') IGNORE NULLS)
                   OVER (PARTITION BY file_name ORDER BY line_no),
               try_cast(regexp_extract(line, '^\).* AUTO_INCREMENT=(\d+)', 1) AS BIGINT)
        FROM {{landed_lines}} WHERE starts_with(file_name, 'dump/')
    ) GROUP BY table_name
), screened AS (
    SELECT customer_id,
           lower(strip_accents(COLUMNS(
               ['email', 'street', 'ext_no', 'int_no', 'name', 'postal_code', 'municipality_code']
           ))) AS "\0",
           greatest(length(first_name), length(surname1), length(surname2)) <= 30
               AND greatest(length(phone), length(ext_no), length(int_no)) <= 10
               AND greatest(length(street), length(name)) <= 150 AND length(email) <= 100
               AND greatest(length(postal_code), length(municipality_code)) <= 5
               AND sex IN ('F', 'M', 'f', 'm') AND year(birth_date) BETWEEN 1 AND 9999 AS fits
    FROM shoppers LEFT JOIN neighborhoods USING (neighborhood_id)
), refused AS (
    SELECT *, CASE WHEN (municipality_code IN (
                           SELECT f[1] FROM loaded WHERE table_name = 'municipios')) IS NOT true
                       THEN 'orphan'
                   WHEN NOT fits THEN 'invalid' END AS refusal
    FROM screened
), judged AS (
    SELECT *, coalesce(refusal, if(
        customer_id > min(customer_id) OVER (PARTITION BY refusal, email) OR email IN (
            SELECT f[9] FROM loaded WHERE table_name = 'clientes'
                AND f[1] IN (SELECT f[5] FROM loaded WHERE table_name = 'ventas')),
        'duplicate', 'inserted')) AS outcome
    FROM refused
), with_neighborhood AS (
    SELECT *, coalesce(reused, dense_rank() OVER (PARTITION BY reused ORDER BY maker) - 1
                  + (SELECT next_id FROM next_ids WHERE table_name = 'colonias')) AS id_colonia
    FROM (
        SELECT *, min(customer_id) OVER (PARTITION BY name, postal_code, municipality_code) AS maker,
               (SELECT min(id) FROM loaded WHERE table_name = 'colonias'
                    AND f[2:4] = [name, postal_code, municipality_code]) AS reused
        FROM judged WHERE outcome = 'inserted')
), with_address AS (
    SELECT customer_id, id_colonia,
           coalesce(reused, dense_rank() OVER (PARTITION BY reused ORDER BY maker) - 1
               + (SELECT next_id FROM next_ids WHERE table_name = 'direcciones')) AS id_direccion,
           row_number() OVER (ORDER BY customer_id) - 1
               + (SELECT next_id FROM next_ids WHERE table_name = 'clientes') AS cliente_id
    FROM (
        SELECT customer_id, id_colonia,
               if(int_no IS NULL, customer_id,
                  min(customer_id) OVER (PARTITION BY id_colonia, street, ext_no, int_no)) AS maker,
               (SELECT min(id) FROM loaded WHERE table_name = 'direcciones' AND f[2] = street
                    AND f[3] = ext_no AND f[4] = int_no AND f[5] = id_colonia::VARCHAR) AS reused
        FROM with_neighborhood)
)
SELECT customer_id, outcome, cliente_id, id_direccion, id_colonia
FROM judged LEFT JOIN with_address USING (customer_id)
