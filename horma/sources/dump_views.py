"""Views that map a restored store database to the retail schema, so all reports can run on it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from horma.functions.text import fold
from horma.sources.retail import RETAIL
from horma.sources.schema import Tables

# Lookup columns that must be non-null for each report, to match its inner join semantics.
_REQUIRED_LABELS = {
    "above_average_customers": {"neighborhoods": ["municipality", "state"]},
    "supplier_cancellations": {"purchase_orders": ["supplier"]},
    "dead_stock": {"skus": ["size", "color"]},
    "multi_branch_customers": {"sellers": ["branch"]},
    "overstock_by_size": {"skus": ["size"]},
    "customers_by_municipality": {"neighborhoods": ["municipality"]},
    "customers_outside_branch_areas": {"neighborhoods": ["municipality"]},
}


def to_retail_tables(dump_tables: Tables) -> dict[str, DataFrame]:
    """Denormalize the 20 dump tables into the ten retail tables. Unmatched lookups yield nulls."""

    def project(table: str, **columns: str) -> DataFrame:
        return dump_tables[table].select(
            *[col(old).alias(new) for new, old in columns.items()]
        )

    def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        labels_df = lookup_df.withColumnRenamed(join_key, "listed")
        joined_df = df.join(labels_df, fold(join_key) == fold("listed"), "left")
        return joined_df.withColumn(join_key, coalesce("listed", join_key)).drop(
            "listed"
        )

    person_columns = {
        "first_name": "nombre",
        "surname1": "apellido1",
        "surname2": "apellido2",
        "birth_date": "fecha_nacimiento",
        "phone": "telefono",
        "email": "email",
    }
    states = project("estados", state_code="clave", state="nombre")
    municipalities = project(
        "municipios",
        municipality_code="clave",
        municipality="nombre",
        state_code="clave_estado",
    )
    neighborhoods = dump_tables["colonias"].toDF(
        "neighborhood_id", "name", "postal_code", "municipality_code"
    )
    addresses = dump_tables["direcciones"].toDF(
        "address_id", "street", "ext_no", "int_no", "neighborhood_id"
    )
    sites = project(
        "direcciones", address_id="id_direccion", branch_neighborhood_id="id_colonia"
    )
    branches = project(
        "sucursales",
        branch_id="sucursal_id",
        branch="nombre",
        address_id="id_direccion",
    )
    shoppers = project(
        "clientes",
        customer_id="cliente_id",
        sex="sexo",
        address_id="id_direccion",
        **person_columns
    )
    sellers = project(
        "vendedores",
        seller_id="vendedor_id",
        salary="sueldo",
        branch_id="sucursal_id",
        **person_columns
    )
    models = dump_tables["modelos"].toDF(
        "model_id", "name", "description", "list_price", "photo", "brand_id"
    )
    brands = dump_tables["marcas"].toDF("brand_id", "brand")
    skus = (
        dump_tables["inventario"]
        .toDF("sku_id", "size_id", "model_id", "color_id")
        .join(dump_tables["tallas"].toDF("size_id", "size"), "size_id", "left")
        .join(dump_tables["colores"].toDF("color_id", "color"), "color_id", "left")
    )
    stock = dump_tables["inventario_sucursales"].toDF(
        "stock_id", "branch_id", "sku_id", "quantity"
    )
    orders = dump_tables["pedidos"].toDF(
        "order_id", "supplier_id", "order_date", "status"
    )
    suppliers = project("proveedores", supplier_id="proveedor_id", supplier="nombre")

    enriched_neighborhoods = join_lookup(
        neighborhoods, municipalities, "municipality_code"
    )
    retail_tables = {
        "neighborhoods": join_lookup(enriched_neighborhoods, states, "state_code"),
        "shoppers": shoppers.join(addresses, "address_id", "left"),
        "sellers": sellers.join(
            branches.join(sites, "address_id", "left"), "branch_id", "left"
        ),
        "shoe_models": models.join(brands, "brand_id", "left"),
        "skus": skus,
        "branch_stock": stock.join(branches, "branch_id", "left"),
        "purchase_orders": orders.join(suppliers, "supplier_id", "left"),
        "purchase_lines": dump_tables["detalle_pedido"].toDF(
            *RETAIL["purchase_lines"].columns
        ),
        "receipts": dump_tables["ventas"].toDF(*RETAIL["receipts"].columns),
        "receipt_lines": dump_tables["detalle_ventas"].toDF(
            *RETAIL["receipt_lines"].columns
        ),
    }
    return {
        name: df.select(*RETAIL[name].columns) for name, df in retail_tables.items()
    }


def filter_for_report(report_name: str, retail: Tables) -> dict[str, DataFrame]:
    """Drop rows from `to_retail_tables` output that lack lookup values required by the report.

    Also nulls `state_code` for neighborhoods with no matching state, so they count toward no state.
    """
    state_code = when(col("state").isNotNull(), col("state_code"))
    tables = {
        **retail,
        "neighborhoods": retail["neighborhoods"].withColumn("state_code", state_code),
    }
    required = _REQUIRED_LABELS.get(report_name, {})
    return tables | {
        name: tables[name].dropna(subset=labels) for name, labels in required.items()
    }
