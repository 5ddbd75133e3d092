"""Joins and aggregations shared across reports.

Where possible, facts are pre-aggregated before joining to a dimension, so that a hot key such as
a popular SKU or the walk-in account contributes a single row to the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    lpad,
    trunc,
)
from pyspark.sql.group import GroupedData

from horma.functions.dates import is_on_or_before
from horma.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from horma.sources.retail import Tables

ALL = "all"


def branch_receipts(tables: Tables) -> DataFrame:
    """Inner join receipts to sellers to add `branch_id`."""
    return tables["receipts"].join(
        tables["sellers"].select("seller_id", "branch_id"), "seller_id"
    )


def dated_lines(tables: Tables) -> DataFrame:
    """Inner join receipt lines to receipts to add `sale_date`."""
    return tables["receipt_lines"].join(
        tables["receipts"].select("sale_id", "sale_date"), "sale_id"
    )


def purchase_order_lines(tables: Tables) -> DataFrame:
    """Inner join purchase lines to their orders to add the supplier, date and status."""
    return tables["purchase_lines"].join(tables["purchase_orders"], "order_id")


def group_by_non_null_key(df: DataFrame, key: str) -> GroupedData:
    """Drop null keys and group by `key`, for a result used in both a join and a grand total.

    Spark would infer the null filter only for the join branch. Filtering explicitly gives both
    branches the same plan, so they reuse one scan and one shuffle.
    """
    return df.where(col(key).isNotNull()).groupBy(key)


def units_per(tables: Tables, key: str) -> DataFrame:
    """Return `units` sold, net of returns, per `key` (`sale_id` or `sku_id`)."""
    return group_by_non_null_key(tables["receipt_lines"], key).agg(
        F.sum("quantity").alias("units")
    )


def sku_models(tables: Tables) -> DataFrame:
    return tables["skus"].select("sku_id", "model_id")


def catalog(tables: Tables, how: str = "inner") -> DataFrame:
    """Join SKUs to their `model` name and list price; `how="left"` keeps unmatched SKUs."""
    models = tables["shoe_models"].select(
        "model_id", col("name").alias("model"), "list_price"
    )
    return tables["skus"].join(models, "model_id", how)


def filter_known_shoppers(df: DataFrame, tables: Tables) -> DataFrame:
    return df.join(tables["shoppers"], "customer_id", "left_semi")


def buying_habits(tables: Tables, as_of: date) -> DataFrame:
    """Return `recency_days`, `frequency` and `spend` per customer with a purchase by `as_of`."""
    rfm_metrics = (
        tables["receipts"]
        .where(is_on_or_before("sale_date", as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("total").cast(MONEY_TOTAL_TYPE).alias("spend"),
        )
    )
    return filter_known_shoppers(rfm_metrics, tables)


def monthly_model_units(tables: Tables, end_date: date) -> DataFrame:
    """Return `units` sold per `model_id` and `month` through `end_date`, ignoring returns."""
    return (
        dated_lines(tables)
        .where((col("quantity") > 0) & is_on_or_before("sale_date", end_date))
        .groupBy("sku_id", trunc("sale_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("units"))
        .join(sku_models(tables), "sku_id")
        .groupBy("model_id", "month")
        .agg(F.sum("units").alias("units"))
    )


def line_totals(tables: Tables) -> DataFrame:
    """Return `line_count` and `line_total` for each sale that has lines."""
    return (
        tables["receipt_lines"]
        .groupBy("sale_id")
        .agg(count("*").alias("line_count"), F.sum("subtotal").alias("line_total"))
    )


def group_by_branch_and_period(df: DataFrame) -> GroupedData:
    """Group by `branch_id`, `year` and `month`, with subtotals at each branch and period level."""
    grouping_sets = [
        [*branch_cols, *period_cols]
        for branch_cols in (["branch_id"], [])
        for period_cols in (["year", "month"], ["year"], [])
    ]
    return df.groupingSets(grouping_sets, "branch_id", "year", "month")


def branch_and_period_labels() -> list[Column]:
    """Return the `branch_key` and `period` label columns for `group_by_branch_and_period`."""
    month = lpad(col("month").cast("string"), 2, "0")
    return [
        coalesce(col("branch_id").cast("string"), lit(ALL)).alias("branch_key"),
        concat_ws("-", year_label(), month).alias("period"),
    ]


def year_label() -> Column:
    """Format the `year` column as four digits, or `all` where it is null."""
    return coalesce(lpad(col("year").cast("string"), 4, "0"), lit(ALL))
