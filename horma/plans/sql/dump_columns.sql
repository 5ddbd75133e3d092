-- Each table's columns in tuple order as name:type. vN is text of at most N characters, ? marks a
-- nullable column, * the primary key, and > a foreign key's parent and action on delete.
WITH declared (table_name, unique_key, layout) AS (VALUES
    ('estados', 'nombre', 'clave:v2* nombre:v40'),
    ('municipios', NULL, 'clave:v5* nombre:v100 clave_estado:v2>estados>C'),
    ('colonias', 'clave_mun,cp,nombre',
     'id_colonia:id* nombre:v150 cp:v5 clave_mun:v5>municipios>C'),
    ('direcciones', 'id_colonia,calle,num_ext,num_int',
     'id_direccion:id* calle:v150 num_ext:v10 num_int:v10? id_colonia:id>colonias>R'),
    ('clientes', 'email', 'cliente_id:id* nombre:v30 apellido1:v30 apellido2:v30
      fecha_nacimiento:date id_direccion:id>direcciones>C telefono:v10 sexo:sex email:v100'),
    ('sucursales', 'id_direccion',
     'sucursal_id:id* nombre:v30 id_direccion:id>direcciones>C telefono:v10'),
    ('vendedores', 'email', 'vendedor_id:id* nombre:v30 apellido1:v30 apellido2:v30
      fecha_nacimiento:date sueldo:money id_direccion:id>direcciones>N telefono:v10 email:v100
      sucursal_id:id>sucursales>C'),
    ('proveedores', 'email',
     'proveedor_id:id* nombre:v50 id_direccion:id>direcciones>C telefono:v10 email:v100'),
    ('marcas', 'nombre', 'marca_id:id* nombre:v40'),
    ('modelos', 'nombre', 'modelo_id:id* nombre:v40 descripcion:text precio_venta:money foto:v255?
      marca_id:id>marcas>C'),
    ('colores', 'nombre', 'color_id:id* nombre:v20'),
    ('tallas', 'talla', 'talla_id:id* talla:size'),
    ('inventario', NULL,
     'inventario_id:id* talla_id:id>tallas>R modelo_id:id>modelos>C color_id:id>colores>R'),
    ('inventario_sucursales', 'sucursal_id,inventario_id',
     'id_inv_suc:id* sucursal_id:id>sucursales>C inventario_id:id>inventario>R cantidad:smallint'),
    ('detalle_proveedores', NULL, 'proveedor_id:id*>proveedores>C inventario_id:id*>inventario>R'),
    ('pedidos', NULL,
     'pedido_id:id* proveedor_id:id>proveedores>C fecha_pedido:date estatus:status'),
    ('detalle_pedido', NULL, 'pedido_id:id*>pedidos>C id_inv_suc:id*>inventario_sucursales>R
      cantidad:smallint precio_compra:money'),
    ('ventas', NULL, 'venta_id:id* fecha:date hora:time total:money? cliente_id:id>clientes>N
      vendedor_id:id>vendedores>C'),
    ('detalle_ventas', NULL,
     'venta_id:id*>ventas>C inventario_id:id*>inventario>R cantidad:smallint subtotal:money'),
    ('usuarios', 'nombre', 'id:id* nombre:v30 contrasena:v64')
), entries AS (
    SELECT table_name, unique_key, len(parts) AS width, generate_subscripts(parts, 1) AS place,
           unnest(parts) AS entry
    FROM (SELECT *, regexp_split_to_array(layout, '\s+') AS parts FROM declared)
)
SELECT * EXCLUDE (entry), split_part(entry, ':', 1) AS column_name,
       regexp_extract(entry, ':(\w+)', 1) AS kind, kind = 'text' OR kind LIKE 'v%' AS is_text,
       contains(entry, '?') AS nullable, contains(entry, '*') AS in_primary_key,
       nullif(split_part(entry, '>', 2), '') AS parent, split_part(entry, '>', 3) AS on_delete
FROM entries
