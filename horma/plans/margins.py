"""Profitability reports: markup of list price over cost, and realized gross margin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from horma.functions.enums import CANCELLED, status_is
from horma.functions.numbers import (
    COST_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    percent,
    format_percent,
    sum_where,
)
from horma.operators.asof import asof_join
from horma.operators.rows import top_n
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, Tables, open_tables

# Optional source table holding precomputed `markup_candidates`, shared by both markup reports.
MARKUP_CANDIDATES = "markup_candidates"


def highest_markup(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """Return the purchase lines with the highest markup and their model's share of units sold.

    Only models with sales are ranked. Zero-cost lines have a null markup and sort last.
    """
    markup = col("markup_pct")
    return _markup_report(open_tables(spark, source), top, markup.isNull(), -markup)


def lowest_markup(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """Return the purchase lines with the lowest markup and their model's share of units sold.

    Only models with sales are ranked. Zero-cost lines have a null markup and sort first.
    """
    return _markup_report(open_tables(spark, source), top, col("markup_pct"))


def model_gross_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and gross margin per model, using each SKU's cost as of the sale date.

    Sales before a SKU's first purchase count toward revenue but are excluded from the margin.
    """
    tables = open_tables(spark, source)
    daily_sales = (
        facts.dated_lines(tables)
        .groupBy("sku_id", col("sale_date").alias("day"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
        )
    )
    daily_costs = (
        facts.purchase_order_lines(tables)
        .where(~status_is(CANCELLED))
        .join(tables["branch_stock"].select("stock_id", "sku_id"), "stock_id")
        .groupBy("sku_id", col("order_date").alias("day"))
        .agg(max_by("unit_cost", struct("order_id", "stock_id")).alias("unit_cost"))
    )
    has_cost = col("unit_cost").isNotNull()
    profit = col("costed_revenue") - col("cost")
    return (
        asof_join(daily_sales, daily_costs, "sku_id", "day", "unit_cost")
        .join(facts.sku_models(tables), "sku_id")
        .groupBy("model_id")
        .agg(
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            sum_where(~has_cost, col("lines")).alias("uncosted_lines"),
            sum_where(has_cost, col("revenue"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("costed_revenue"),
            sum_where(has_cost, col("units") * col("unit_cost"))
            .cast(COST_TOTAL_TYPE)
            .alias("cost"),
        )
        .withColumn("margin_pct", percent(profit, col("costed_revenue")))
    )


def markup_candidates(tables: Tables) -> DataFrame:
    """Return purchase lines of sold models, with markup and the model's share of units sold."""
    # Left joins keep unmatched SKUs and models, because their units count toward the total.
    sold_models = settle(
        facts.units_per(tables, "sku_id")
        .join(facts.sku_models(tables), "sku_id", "left")
        .groupBy("model_id")
        .agg(F.sum("units").alias("units"))
        .join(tables["shoe_models"], "model_id", "left")
        .select("model_id", col("name").alias("model"), "list_price", "units")
    )
    cost = col("unit_cost")
    candidates = (
        tables["purchase_lines"]
        .join(tables["branch_stock"].select("stock_id", "sku_id"), "stock_id")
        .join(facts.sku_models(tables).join(sold_models.dropna(), "model_id"), "sku_id")
        .select(
            "order_id",
            "stock_id",
            "model_id",
            "model",
            "unit_cost",
            "list_price",
            "units",
        )
        .withColumn("markup_pct", percent(col("list_price") - cost, cost, 6))
    )
    sales_share = percent(col("units"), sold_models.agg(F.sum("units")).scalar())
    return candidates.withColumn("sales_share", sales_share).drop("units")


def _markup_report(tables: Tables, top: int, *order: Column) -> DataFrame:
    candidates = (
        tables[MARKUP_CANDIDATES]
        if MARKUP_CANDIDATES in tables
        else markup_candidates(tables)
    )
    top_lines = top_n(candidates, top, *order, "order_id", "stock_id")
    return top_lines.withColumn("sales_share", format_percent(col("sales_share")))
