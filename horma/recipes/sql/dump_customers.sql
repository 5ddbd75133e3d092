SELECT fields[1]::BIGINT AS cliente_id, fields[2] AS nombre, fields[3] AS apellido1,
       fields[4] AS apellido2, fields[5]::DATE AS fecha_nacimiento,
       fields[6]::BIGINT AS id_direccion,
       fields[7] AS telefono, upper(fields[8]) AS sexo, fields[9] AS email
FROM {{dump_rows}}
WHERE table_name = 'clientes' AND fate = 'loaded'
