"""Schemas of the 20 store database tables, named as in SQL dumps, with columns in tuple order."""

from horma.functions.enums import PENDING
from horma.sources.schema import (
    DATE,
    MONEY,
    QUANTITY,
    SEX,
    SHOE_SIZE,
    STATUS,
    TEXT,
    TIME,
    ReferentialAction,
    Field,
    Table,
    build_schema,
    varchar,
)

DUMP = build_schema(
    Table(
        "estados",
        (Field("clave", varchar(2)), Field("nombre", varchar(40))),
        primary_key=("clave",),
        unique_key=("nombre",),
    ),
    Table(
        "municipios",
        (
            Field("clave", varchar(5)),
            Field("nombre", varchar(100)),
            Field("clave_estado", varchar(2), parent="estados"),
        ),
        primary_key=("clave",),
    ),
    Table(
        "colonias",
        (
            Field("id_colonia"),
            Field("nombre", varchar(150)),
            Field("cp", varchar(5)),
            Field("clave_mun", varchar(5), parent="municipios"),
        ),
        primary_key=("id_colonia",),
        unique_key=("clave_mun", "cp", "nombre"),
    ),
    Table(
        "direcciones",
        (
            Field("id_direccion"),
            Field("calle", varchar(150)),
            Field("num_ext", varchar(10)),
            Field("num_int", varchar(10), nullable=True),
            Field("id_colonia", parent="colonias", action=ReferentialAction.RESTRICT),
        ),
        primary_key=("id_direccion",),
        unique_key=("id_colonia", "calle", "num_ext", "num_int"),
    ),
    Table(
        "clientes",
        (
            Field("cliente_id"),
            Field("nombre", varchar(30)),
            Field("apellido1", varchar(30)),
            Field("apellido2", varchar(30)),
            Field("fecha_nacimiento", DATE),
            Field("id_direccion", parent="direcciones"),
            Field("telefono", varchar(10)),
            Field("sexo", SEX),
            Field("email", varchar(100)),
        ),
        primary_key=("cliente_id",),
        unique_key=("email",),
    ),
    Table(
        "sucursales",
        (
            Field("sucursal_id"),
            Field("nombre", varchar(30)),
            Field("id_direccion", parent="direcciones"),
            Field("telefono", varchar(10)),
        ),
        primary_key=("sucursal_id",),
        unique_key=("id_direccion",),
    ),
    Table(
        "vendedores",
        (
            Field("vendedor_id"),
            Field("nombre", varchar(30)),
            Field("apellido1", varchar(30)),
            Field("apellido2", varchar(30)),
            Field("fecha_nacimiento", DATE),
            Field("sueldo", MONEY),
            Field(
                "id_direccion", parent="direcciones", action=ReferentialAction.NO_ACTION
            ),
            Field("telefono", varchar(10)),
            Field("email", varchar(100)),
            Field("sucursal_id", parent="sucursales"),
        ),
        primary_key=("vendedor_id",),
        unique_key=("email",),
    ),
    Table(
        "proveedores",
        (
            Field("proveedor_id"),
            Field("nombre", varchar(50)),
            Field("id_direccion", parent="direcciones"),
            Field("telefono", varchar(10)),
            Field("email", varchar(100)),
        ),
        primary_key=("proveedor_id",),
        unique_key=("email",),
    ),
    Table(
        "marcas",
        (Field("marca_id"), Field("nombre", varchar(40))),
        primary_key=("marca_id",),
        unique_key=("nombre",),
    ),
    Table(
        "modelos",
        (
            Field("modelo_id"),
            Field("nombre", varchar(40)),
            Field("descripcion", TEXT),
            Field("precio_venta", MONEY),
            Field("foto", varchar(255), nullable=True),
            Field("marca_id", parent="marcas"),
        ),
        primary_key=("modelo_id",),
        unique_key=("nombre",),
    ),
    Table(
        "colores",
        (Field("color_id"), Field("nombre", varchar(20))),
        primary_key=("color_id",),
        unique_key=("nombre",),
    ),
    Table(
        "tallas",
        (Field("talla_id"), Field("talla", SHOE_SIZE)),
        primary_key=("talla_id",),
        unique_key=("talla",),
    ),
    Table(
        "inventario",
        (
            Field("inventario_id"),
            Field("talla_id", parent="tallas", action=ReferentialAction.RESTRICT),
            Field("modelo_id", parent="modelos"),
            Field("color_id", parent="colores", action=ReferentialAction.RESTRICT),
        ),
        primary_key=("inventario_id",),
    ),
    Table(
        "inventario_sucursales",
        (
            Field("id_inv_suc"),
            Field("sucursal_id", parent="sucursales"),
            Field(
                "inventario_id", parent="inventario", action=ReferentialAction.RESTRICT
            ),
            Field("cantidad", QUANTITY),
        ),
        primary_key=("id_inv_suc",),
        unique_key=("sucursal_id", "inventario_id"),
    ),
    Table(
        "detalle_proveedores",
        (
            Field("proveedor_id", parent="proveedores"),
            Field(
                "inventario_id", parent="inventario", action=ReferentialAction.RESTRICT
            ),
        ),
        primary_key=("proveedor_id", "inventario_id"),
    ),
    Table(
        "pedidos",
        (
            Field("pedido_id"),
            Field("proveedor_id", parent="proveedores"),
            Field("fecha_pedido", DATE),
            Field("estatus", STATUS, default=PENDING),
        ),
        primary_key=("pedido_id",),
    ),
    Table(
        "detalle_pedido",
        (
            Field("pedido_id", parent="pedidos"),
            Field(
                "id_inv_suc",
                parent="inventario_sucursales",
                action=ReferentialAction.RESTRICT,
            ),
            Field("cantidad", QUANTITY),
            Field("precio_compra", MONEY),
        ),
        primary_key=("pedido_id", "id_inv_suc"),
    ),
    Table(
        "ventas",
        (
            Field("venta_id"),
            Field("fecha", DATE),
            Field("hora", TIME),
            Field("total", MONEY, nullable=True),
            Field("cliente_id", parent="clientes", action=ReferentialAction.NO_ACTION),
            Field("vendedor_id", parent="vendedores"),
        ),
        primary_key=("venta_id",),
    ),
    Table(
        "detalle_ventas",
        (
            Field("venta_id", parent="ventas"),
            Field(
                "inventario_id", parent="inventario", action=ReferentialAction.RESTRICT
            ),
            Field("cantidad", QUANTITY),
            Field("subtotal", MONEY),
        ),
        primary_key=("venta_id", "inventario_id"),
    ),
    Table(
        "usuarios",
        (Field("id"), Field("nombre", varchar(30)), Field("contrasena", varchar(64))),
        primary_key=("id",),
        unique_key=("nombre",),
    ),
)
