"""Delete suppliers and models while preserving referential integrity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, count_if, lit, zeroifnull

from horma.functions.dates import CLOSING_DATE, HALF_YEAR_DAYS, is_newer_than
from horma.functions.numbers import sum_or_zero
from horma.operators.cascade import REQUEST, apply_deletes, trace_deletes
from horma.operators.rows import union_by_name
from horma.plans import facts
from horma.plans.purchasing import order_counts
from horma.runtime import settle_as_table
from horma.sources.retail import RETAIL, Source, Tables, open_tables
from horma.sources.schema import ReferentialAction, Field, Table
from horma.sources.store import Output, TableStore

BLOCKING_ROWS_TABLE = "blocking_rows"

# Supplier-to-SKU bridge table, using the retail column names. Only present in dumps.
_SUPPLIER_OFFERS_SCHEMA = Table(
    "detalle_proveedores",
    (
        Field("supplier_id"),
        Field("sku_id", parent="skus", action=ReferentialAction.RESTRICT),
    ),
    primary_key=("supplier_id", "sku_id"),
)


def delete_supplier_cascade(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    max_cancelled_pct: int = 25,
) -> DataFrame:
    """Delete suppliers above `max_cancelled_pct`, cascading to their orders and order lines.

    Returns the deleted and remaining row counts for every supplier.
    """
    db = open_tables(spark, source)
    exceeds_threshold = 100 * col("cancelled") > max_cancelled_pct * col("orders")
    suppliers_to_delete = settle_as_table(
        order_counts(db["purchase_orders"]).where(exceeds_threshold)
    )
    requests = db["purchase_orders"].join(
        suppliers_to_delete, "supplier_id", "left_semi"
    )
    trace = trace_deletes(
        RETAIL,
        db,
        "purchase_orders",
        requests.withColumnRenamed("supplier_id", REQUEST),
    )
    updated_tables, _ = apply_deletes(RETAIL, db, trace)
    store = TableStore(spark, output)
    store.replace(updated_tables)

    orders_left = zeroifnull("orders_left")
    lines_left = zeroifnull("lines_left")
    remaining_counts = _count_rows_per_supplier(store).toDF(
        "supplier_id", "orders_left", "lines_left"
    )
    return (
        _count_rows_per_supplier(db)
        .join(remaining_counts, "supplier_id", "left")
        .select(
            "supplier_id",
            (orders_left == 0).alias("deleted"),
            (col("orders") - orders_left).alias("orders_deleted"),
            (col("lines") - lines_left).alias("lines_deleted"),
            orders_left.alias("orders_left"),
            lines_left.alias("lines_left"),
        )
    )


def delete_model_restrict(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = CLOSING_DATE,
    days: int = HALF_YEAR_DAYS,
) -> DataFrame:
    """Delete models with no sales in the last `days` days, along with their SKUs.

    A stock row or sale line referencing any of a model's SKUs blocks the entire delete for that
    model, as does a supplier offer in a restored dump. These rows are published as `blocking_rows`.
    Returns the outcome for every model selected for deletion.
    """
    db = open_tables(spark, source)
    recent_lines = facts.dated_lines(db).where(is_newer_than("sale_date", days, as_of))
    active_skus = (
        recent_lines.select("sku_id").distinct().join(facts.sku_models(db), "sku_id")
    )
    inactive_models = settle_as_table(
        db["shoe_models"]
        .join(active_skus.select("model_id").distinct(), "model_id", "left_anti")
        .select("model_id")
    )
    schema = RETAIL
    if _SUPPLIER_OFFERS_SCHEMA.name in db:
        schema = {**RETAIL, _SUPPLIER_OFFERS_SCHEMA.name: _SUPPLIER_OFFERS_SCHEMA}
        db = {
            **db,
            _SUPPLIER_OFFERS_SCHEMA.name: db[_SUPPLIER_OFFERS_SCHEMA.name].toDF(
                *_SUPPLIER_OFFERS_SCHEMA.columns
            ),
        }
    trace = trace_deletes(
        schema, db, "shoe_models", inactive_models.withColumn(REQUEST, col("model_id"))
    )
    updated_tables, blocking_rows = apply_deletes(schema, db, trace)
    store = TableStore(spark, output)
    store.replace(
        {
            **updated_tables,
            BLOCKING_ROWS_TABLE: blocking_rows.withColumnRenamed(REQUEST, "model_id"),
        }
    )

    def count_rows(table_name: str) -> Column:
        return count_if(col("table_name") == table_name)

    tables_to_count = {
        "idle": inactive_models,
        "skus": db["skus"],
        "skus_left": store["skus"],
    }
    tagged_dfs = [
        df.select("model_id", lit(name).alias("table_name"))
        for name, df in tables_to_count.items()
    ]
    return (
        union_by_name([*tagged_dfs, store[BLOCKING_ROWS_TABLE]])
        .groupBy("model_id")
        .agg(
            (count_rows("idle") > 0).alias("requested"),
            count_rows("skus").alias("sku_count"),
            count_rows("branch_stock").alias("blocking_stock_rows"),
            count_rows("receipt_lines").alias("blocking_sale_lines"),
            bool_and(col("table_name").isin(*tables_to_count)).alias("deleted"),
            count_rows("skus_left").alias("skus_left"),
        )
        .where("requested")
        .drop("requested")
    )


def _count_rows_per_supplier(tables: Tables) -> DataFrame:
    line_counts = (
        tables["purchase_lines"].groupBy("order_id").agg(count("*").alias("lines"))
    )
    return (
        tables["purchase_orders"]
        .join(line_counts, "order_id", "left")
        .groupBy("supplier_id")
        .agg(count("*").alias("orders"), sum_or_zero("lines").alias("lines"))
    )
