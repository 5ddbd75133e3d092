"""Recipes for reading, writing and modifying tables, and for creating views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit

from horma.functions.dates import CLOSING_DATE, is_newer_than
from horma.functions.enums import (
    CANCELLED,
    PENDING,
    RECEIVED,
    STATUSES,
    order_status,
    status_is,
)
from horma.operators.cascade import REQUEST, apply_deletes, trace_deletes
from horma.operators.ordered import number_rows
from horma.operators.rows import literal_rows
from horma.operators.updates import apply_deltas, update_where
from horma.plans import facts
from horma.sources import dump
from horma.sources.dump_files import read_dump
from horma.sources.dump_schema import DUMP
from horma.sources.retail import RETAIL, Source, open_tables
from horma.sources.store import Append, Output, TableStore
from horma.sources.text_files import read_landing_lines, unpack_landing_files


def all_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """FROM: read the receipts table with its declared schema, without schema inference."""
    return open_tables(spark, source)["receipts"]


def dump_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse a SQL dump's customer INSERTs into typed rows. Supports lines of any length."""
    lines = read_dump(spark, unpack_landing_files(open_tables(spark, source), "dump"))
    return dump.read_table(lines, "clientes")


def publish_price_list(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """DROP, CREATE and INSERT: overwrite the price list with the current price of every SKU."""
    prices = facts.catalog(open_tables(spark, source))
    store = TableStore(spark, output)
    store.replace(
        {"price_list": prices.select("sku_id", "model", "size", "color", "list_price")}
    )
    return store["price_list"]


def archive_closed_orders(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """INSERT INTO by column name: append received or cancelled orders not yet in the archive."""
    orders = open_tables(spark, source)["purchase_orders"].where(
        status_is(RECEIVED, CANCELLED)
    )
    store = TableStore(spark, output)
    if "closed_orders" in store:
        orders = orders.join(store["closed_orders"], "order_id", "left_anti")
    store.publish({"closed_orders": Append(orders)})
    return store["closed_orders"]


def daily_sales_view(spark: SparkSession, source: Source) -> DataFrame:
    """CREATE OR REPLACE VIEW: register a daily sales view and query days with positive revenue."""
    by_day = open_tables(spark, source)["receipts"].groupBy("sale_date")
    totals = by_day.agg(count("*").alias("sales"), F.sum("total").alias("revenue"))
    totals.createOrReplaceTempView("daily_sales")
    return spark.sql("SELECT * FROM daily_sales WHERE revenue > 0")


def orders_per_status(spark: SparkSession, source: Source) -> DataFrame:
    """SELECT without FROM: count orders per status, using literal rows to include zero counts."""
    grouped = open_tables(spark, source)["purchase_orders"].groupBy(
        order_status().alias("status")
    )
    return (
        literal_rows(spark, "status", STATUSES)
        .join(grouped.agg(count("*").alias("orders")), "status", "left")
        .fillna(0)
    )


def expire_forgotten_orders(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE, days: int = 365
) -> DataFrame:
    """UPDATE ... WHERE: return all orders, cancelling pending ones at least `days` days old."""
    is_stale = status_is(PENDING) & ~is_newer_than("order_date", days, as_of)
    orders = open_tables(spark, source)["purchase_orders"]
    return update_where(orders, is_stale, status=lit(CANCELLED))


def stock_with_pending_orders(spark: SparkSession, source: Source) -> DataFrame:
    """UPDATE ... JOIN: return projected stock levels after all pending orders are delivered."""
    db = open_tables(spark, source)
    pending_lines = facts.purchase_order_lines(db).where(status_is(PENDING))
    return apply_deltas(db["branch_stock"], pending_lines, "stock_id", "quantity")


def invoice_numbers(
    spark: SparkSession, source: Source, *, last_used: int = 0
) -> DataFrame:
    """AUTO_INCREMENT: assign gapless invoice numbers to sales in chronological order."""
    sales = open_tables(spark, source)["receipts"].select(
        "sale_date", "sale_time", "sale_id"
    )
    return number_rows(sales, "invoice_no", sales.columns, after=last_used)


def new_orders_with_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """DEFAULT: parse valid new orders from landing files, flagging those with a defaulted status."""
    lines = read_landing_lines(open_tables(spark, source), "append")
    fields = DUMP["pedidos"].fields[1:]
    tuples = dump.parse_insert_tuples(lines, "pedidos", named_columns=True)
    validated = dump.validate_named_tuples(tuples, fields)
    uses_default_status = ~array_contains("columns", "estatus")
    return validated.where(col("reason").isNull()).select(
        *dump.ORIGIN_COLUMNS,
        *dump.cast_fields(fields),
        uses_default_status.alias("defaulted")
    )


def lines_after_purging_old_sales(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE, days: int = 730
) -> DataFrame:
    """ON DELETE CASCADE: return the lines left after deleting receipts at least `days` days old."""
    db = open_tables(spark, source)
    expired = db["receipts"].where(~is_newer_than("sale_date", days, as_of))
    trace = trace_deletes(
        RETAIL, db, "receipts", expired.withColumn(REQUEST, col("sale_id"))
    )
    updated_tables, _ = apply_deletes(RETAIL, db, trace)
    return updated_tables["receipt_lines"]


def lines_blocking_empty_stock_deletion(
    spark: SparkSession, source: Source
) -> DataFrame:
    """ON DELETE RESTRICT: return the purchase lines that block deletion of out-of-stock rows."""
    db = open_tables(spark, source)
    empty = db["branch_stock"].where(col("quantity") <= 0)
    trace = trace_deletes(
        RETAIL, db, "branch_stock", empty.withColumn(REQUEST, col("stock_id"))
    )
    return trace.blockers["purchase_lines"].drop(REQUEST)
