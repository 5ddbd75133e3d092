"""Inventory reports: dead stock, overstock, replenishment, transfers and valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    flatten,
    greatest,
    last,
    lead,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from horma.functions.dates import (
    CLOSING_DATE,
    HALF_YEAR_DAYS,
    is_newer_than,
    is_on_or_before,
)
from horma.functions.enums import (
    CANCELLED,
    CONFIRMED,
    IN_TRANSIT,
    PENDING,
    RECEIVED,
    status_is,
)
from horma.functions.numbers import (
    COST_TOTAL_TYPE,
    rounded_ratio,
    sum_or_zero,
    sum_where,
)
from horma.functions.text import fold
from horma.operators.ordered import group_ordered, total
from horma.operators.rows import union_by_name
from horma.plans import facts
from horma.sources.retail import Source, Tables, open_tables

# Risk labels for the overstock report, and the variant JSON schema for the dead stock report.
NO_DATA = "SIN DATOS"
HIGH_RISK = "ALTO RIESGO"
LOW_RISK = "BAJO RIESGO"
VARIANT_JSON = "array<struct<Talla: decimal(3,1), Color: string>>"


def dead_stock(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    days: int = HALF_YEAR_DAYS
) -> DataFrame:
    """Return fully stocked size and color variants with no sales in `days` days, per model name.

    A stock row is fully stocked if its quantity is the maximum across rows of catalogued SKUs.
    A SKU also counts as unsold if returns offset its recent sales across all branches.
    """
    tables = open_tables(spark, source)
    stock = tables["branch_stock"].join(facts.catalog(tables), "sku_id")
    recently_sold_skus = (
        facts.dated_lines(tables)
        .where(is_newer_than("sale_date", days, as_of))
        .groupBy("sku_id")
        .agg(F.sum("quantity").alias("units"))
        .where(col("units") > 0)
    )
    # Collect each distinct variant once with its count, bounding the list to sizes * colors.
    variant_counts = sort_array(collect_list(struct("variant", "shelves")))
    variants = flatten(
        transform(variant_counts, lambda x: array_repeat(x["variant"], x["shelves"]))
    )
    return (
        stock.where(col("quantity") == stock.agg(F.max("quantity")).scalar())
        .join(recently_sold_skus, "sku_id", "left_anti")
        .groupBy(fold("model").alias("name"), struct("size", "color").alias("variant"))
        .agg(
            F.min("model").alias("model"),
            count("*").cast("int").alias("shelves"),
            F.sum("quantity").alias("stock"),
        )
        .groupBy("name")
        .agg(
            F.min("model").alias("model"),
            variants.alias("variants"),
            F.sum("stock").alias("stock"),
        )
        .withColumn("variants_json", to_json(col("variants").cast(VARIANT_JSON)))
        .select("model", "variants", "variants_json", "stock")
    )


def overstock_by_size(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = 5,
    label_unsold: bool = False
) -> DataFrame:
    """Return the ratio of stock to all-time units sold and a risk label per size, highest first.

    Following the legacy report, a size that never sold is identified only by its id unless
    `label_unsold` is set.
    """
    tables = open_tables(spark, source)
    sku_totals = (
        union_by_name(
            [
                tables["branch_stock"].select("sku_id", col("quantity").alias("stock")),
                tables["receipt_lines"].select("sku_id", col("quantity").alias("sold")),
            ]
        )
        .groupBy("sku_id")
        .agg(F.sum("stock").alias("stock"), F.sum("sold").alias("sold"))
    )
    ratio = col("ratio")
    risk = (
        when(ratio.isNull(), NO_DATA)
        .when(ratio > threshold, HIGH_RISK)
        .otherwise(LOW_RISK)
    )
    return (
        tables["skus"]
        .join(sku_totals, "sku_id", "left")
        .groupBy("size_id")
        .agg(
            when((count("sold") > 0) | label_unsold, F.min("size")).alias("size"),
            F.sum("sold").alias("units_sold"),
            F.sum("stock").alias("stock"),
        )
        .where(col("stock").isNotNull())
        .withColumn("ratio", rounded_ratio(col("stock"), col("units_sold"), 2))
        .withColumn("risk", risk)
        .orderBy(desc_nulls_last("ratio"))
    )


def stock_reorder_list(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    days: int = HALF_YEAR_DAYS
) -> DataFrame:
    """Return the reorder quantity and supplier per branch and SKU.

    The quantity is demand over the last `days` days minus stock on hand and pending orders. The
    supplier comes from the SKU's latest non-cancelled order at any branch.
    """
    tables = open_tables(spark, source)
    order_summary = (
        facts.purchase_order_lines(tables)
        .where(~status_is(CANCELLED))
        .groupBy("stock_id")
        .agg(
            sum_where(status_is(PENDING), col("quantity")).alias("pending"),
            F.max(struct("order_date", "order_id", "supplier_id")).alias("last_order"),
        )
    )
    sku_window = Window.partitionBy("sku_id")
    return (
        tables["branch_stock"]
        .join(order_summary, "stock_id", "left")
        .groupBy("branch_id", "sku_id")
        .agg(
            F.sum("quantity").alias("on_hand"),
            sum_or_zero("pending").alias("pending"),
            F.max("last_order").alias("last_order"),
        )
        .join(_branch_demand(tables, as_of, days), ["branch_id", "sku_id"], "left")
        .withColumn("demand", zeroifnull("demand"))
        .select(
            "branch_id",
            "sku_id",
            "on_hand",
            "demand",
            "pending",
            (col("demand") - col("on_hand") - col("pending")).alias("to_order"),
            F.max("last_order").over(sku_window)["supplier_id"].alias("supplier_id"),
        )
        .where(col("to_order") > 0)
    )


def stock_transfer_plan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    days: int = HALF_YEAR_DAYS
) -> DataFrame:
    """Plan transfers of each SKU from branches with surplus stock to those with a shortfall.

    The largest surplus is allocated to the largest shortfall first. Cumulative sums of surpluses
    and shortfalls are merged into one sequence of boundaries, and each interval between them is
    one transfer, avoiding a self-join of branches. Window partitions are bounded because a SKU
    has one row per branch.
    """
    tables = open_tables(spark, source)
    on_hand, demand = (
        greatest(F.sum(column), lit(0)) for column in ("quantity", "demand")
    )
    balances = (
        union_by_name([tables["branch_stock"], _branch_demand(tables, as_of, days)])
        .groupBy("sku_id", "branch_id")
        .agg((on_hand - demand).alias("balance"))
        .where(col("balance") != 0)
        .repartition("sku_id")
    )
    has_surplus = col("balance") > 0
    amount = F.abs("balance")
    allocation_window = Window.partitionBy("sku_id", has_surplus).orderBy(
        amount.desc(), "branch_id"
    )
    boundaries = (
        balances.withColumn("mark", F.sum(amount).over(allocation_window))
        .groupBy("sku_id", "mark")
        .agg(
            F.max(when(has_surplus, col("branch_id"))).alias("giver_ends"),
            F.max(when(~has_surplus, col("branch_id"))).alias("taker_ends"),
        )
    )
    descending_window = Window.partitionBy("sku_id").orderBy(desc("mark"))
    return boundaries.select(
        "sku_id",
        last("giver_ends", ignorenulls=True)
        .over(descending_window)
        .alias("from_branch_id"),
        last("taker_ends", ignorenulls=True)
        .over(descending_window)
        .alias("to_branch_id"),
        (col("mark") - lead("mark", default=0).over(descending_window)).alias("units"),
    ).dropna()


def inventory_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Value stock on hand at FIFO cost, with the order date of the oldest remaining units."""
    tables = open_tables(spark, source)
    stock = tables["branch_stock"].select("stock_id", col("quantity").alias("on_hand"))
    stock = stock.where(col("on_hand") > 0)
    cost_layers = (
        facts.purchase_order_lines(tables)
        .where(status_is(CONFIRMED, IN_TRANSIT, RECEIVED) & (col("quantity") > 0))
        .select("stock_id", "order_date", "order_id", "quantity", "unit_cost")
        .join(stock, "stock_id")
    )
    newest_first = group_ordered(
        cost_layers, ["stock_id"], [desc("order_date"), desc("order_id")]
    )
    valuations = (
        newest_first.with_preceding(newer=total(col("quantity")))
        .rows.withColumn("taken", least("quantity", col("on_hand") - col("newer")))
        .where(col("taken") > 0)
        .groupBy("stock_id")
        .agg(
            F.sum("taken").alias("units"),
            F.sum(col("taken") * col("unit_cost")).alias("value"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )
    return stock.join(valuations, "stock_id", "left").select(
        "stock_id",
        "on_hand",
        zeroifnull("units").alias("valued_units"),
        (col("on_hand") - zeroifnull("units")).alias("unvalued_units"),
        zeroifnull("value").cast(COST_TOTAL_TYPE).alias("stock_value"),
        "oldest_order_date",
    )


def _branch_demand(tables: Tables, as_of: date, days: int) -> DataFrame:
    """Return net units sold per branch and SKU in the `days` days ending on `as_of`."""
    recent_receipts = facts.branch_receipts(tables).where(
        is_newer_than("sale_date", days, as_of) & is_on_or_before("sale_date", as_of)
    )
    return (
        tables["receipt_lines"]
        .join(recent_receipts, "sale_id")
        .groupBy("branch_id", "sku_id")
        .agg(F.sum("quantity").alias("demand"))
    )
