-- Every field of the dump's tuples, with the rule that it breaks and the form in which it compares.
WITH cells AS (
    SELECT * EXCLUDE (fields), fields[place] AS value, len(fields) = width AS right_count
    FROM {{ingest_dump_tuples}} JOIN {{dump_columns}} USING (table_name)
), judged AS (
    SELECT *, CASE kind
        WHEN 'id' THEN regexp_full_match(value, '[0-9]+')
            AND try_cast(value AS DOUBLE) <= 4294967295
        WHEN 'smallint' THEN regexp_full_match(value, '-?[0-9]+')
            AND try_cast(value AS SMALLINT) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(value, '-?[0-9]{1,8}(\.[0-9][0-9]?)?')
        WHEN 'size' THEN regexp_full_match(value, '-?[0-9][0-9]?(\.[0-9])?')
        WHEN 'date' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
            AND try_cast(value AS DATE) >= DATE '0001-01-01'
        WHEN 'time' THEN regexp_full_match(value, '\d\d:[0-5]\d:[0-5]\d') AND value < '24'
        WHEN 'sex' THEN lower(value) IN ('f', 'm')
        WHEN 'status' THEN
            lower(value) IN ('pendiente', 'confirmado', 'en camino', 'recibido', 'cancelado')
        WHEN 'text' THEN true
        ELSE length(value) <= try_cast(kind[2:] AS INT)
    END AS fits
    FROM cells
)
SELECT *,
       CASE WHEN NOT right_count THEN 'field_count'
            WHEN value IS NULL THEN if(nullable, NULL, 'null')
            WHEN fits THEN NULL
            WHEN is_text THEN 'length'
            WHEN kind IN ('sex', 'status') THEN 'enum'
            WHEN kind IN ('date', 'time') THEN kind
            ELSE 'number' END AS rule,
       if(is_text, lower(strip_accents(value)), try_cast(value AS DECIMAL(12, 2))::VARCHAR)
           AS compared
FROM judged
