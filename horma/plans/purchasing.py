"""Supplier and purchase order reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    zeroifnull,
)

from horma.functions.dates import CLOSING_DATE, HALF_YEAR_DAYS, is_newer_than
from horma.functions.enums import CANCELLED, status_is
from horma.functions.numbers import COST_TOTAL_TYPE, percent, format_percent, sum_where
from horma.plans import facts
from horma.sources.retail import Source, open_tables


def supplier_cancellations(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    days: int = HALF_YEAR_DAYS
) -> DataFrame:
    """Return suppliers with cancellations, their rate, and cancelled units up to `days` days old.

    The report's existing business rules count an order once per line and sort the rates as
    strings. `supplier_scorecard` counts each order once.
    """
    db = open_tables(spark, source)
    order_sizes = (
        db["purchase_lines"]
        .groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    weight = coalesce("lines", lit(1))
    is_cancelled = status_is(CANCELLED)
    is_recent = is_newer_than("order_date", days + 1, as_of)
    return (
        db["purchase_orders"]
        .join(order_sizes, "order_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.min("supplier").alias("supplier"),
            F.sum(weight).alias("orders"),
            sum_where(is_cancelled, weight).alias("cancelled"),
            sum_where(is_cancelled & is_recent, col("units")).alias("recent_units"),
        )
        .where(col("cancelled") > 0)
        .withColumn(
            "cancelled_pct", format_percent(percent(col("cancelled"), col("orders")))
        )
        .select(
            "supplier_id",
            "supplier",
            "orders",
            "cancelled",
            "cancelled_pct",
            "recent_units",
        )
        .orderBy("cancelled_pct")
    )


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's cancellation rate and its non-cancelled units, spend and SKU count."""
    db = open_tables(spark, source)
    purchase_totals = (
        facts.purchase_order_lines(db)
        .where(~status_is(CANCELLED))
        .join(db["branch_stock"].select("stock_id", "sku_id"), "stock_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("unit_cost")).alias("spend"),
            count_distinct("sku_id").alias("sku_count"),
        )
    )
    return (
        order_counts(db["purchase_orders"])
        .join(purchase_totals, "supplier_id", "left")
        .select(
            "supplier_id",
            "orders",
            "cancelled",
            percent(col("cancelled"), col("orders"), 2, 5).alias("cancelled_pct"),
            zeroifnull("units").alias("units"),
            zeroifnull("spend").cast(COST_TOTAL_TYPE).alias("spend"),
            zeroifnull("sku_count").alias("sku_count"),
        )
    )


def order_counts(orders: DataFrame) -> DataFrame:
    """Count total and cancelled orders per supplier, as `orders` and `cancelled`."""
    return orders.groupBy("supplier_id").agg(
        count("*").alias("orders"), count_if(status_is(CANCELLED)).alias("cancelled")
    )


def purchase_order_stock(
    spark: SparkSession, source: Source, *, order_id: int | None = None
) -> DataFrame:
    """Join purchase order lines to on-hand stock, optionally filtering by `order_id`."""
    db = open_tables(spark, source)
    lines = facts.purchase_order_lines(db)
    if order_id is not None:
        lines = lines.where(col("order_id") == order_id)
    on_hand = db["branch_stock"].select("stock_id", col("quantity").alias("on_hand"))
    return (
        lines.withColumnRenamed("quantity", "ordered")
        .join(on_hand, "stock_id")
        .select("order_id", "stock_id", "order_date", "status", "ordered", "on_hand")
    )
