"""Sales performance reports for sellers and branches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    desc,
    grouping,
    lag,
    lit,
    month,
    monthname,
    when,
)

from horma.functions.dates import CLOSING_DATE, month_start
from horma.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from horma.functions.text import full_name
from horma.operators.ordered import group_ordered
from horma.operators.rows import union_by_name
from horma.plans import facts
from horma.sources.retail import Source, open_tables

_BRANCH_MONTH = ["branch_id", "year", "month"]


def monthly_top_sellers(
    spark: SparkSession, source: Source, *, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Return sellers whose monthly revenue equals the maximum for any month of the year.

    Ties are kept. The report's existing business rule also keeps a lower-ranked seller who exactly
    matches another month's maximum. `seller_monthly_ranking` ranks strictly within each month.
    """
    db = open_tables(spark, source)
    in_year = col("sale_date").between(date(year, 1, 1), date(year, 12, 31))
    monthly_sales = _seller_months(db["receipts"].where(in_year)).join(
        db["sellers"], "seller_id"
    )
    monthly_max = monthly_sales.groupBy("month").agg(F.max("revenue").alias("revenue"))
    return (
        monthly_sales.join(
            broadcast(monthly_max.select("revenue")), "revenue", "left_semi"
        )
        .orderBy("month", desc("revenue"), "seller_id")
        .select(
            monthname("month").alias("month"),
            "seller_id",
            full_name().alias("seller"),
            "revenue",
        )
    )


def seller_monthly_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's monthly chain and branch ranks and month-over-month revenue change."""
    db = open_tables(spark, source)
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    has_previous_month = lag("month").over(seller_window) == add_months("month", -1)
    change = when(
        has_previous_month, col("revenue") - lag("revenue").over(seller_window)
    )
    monthly_sales = (
        _seller_months(db["receipts"])
        .join(db["sellers"].select("seller_id", "branch_id"), "seller_id")
        .withColumn("revenue_change", change)
    )
    ranked = (
        group_ordered(monthly_sales, ["month"], [desc("revenue")])
        .with_rank("chain_rank")
        .with_rank("branch_rank", within=["branch_id"])
    )
    return ranked.rows.select(
        "month",
        "seller_id",
        "branch_id",
        "sales",
        "revenue",
        "chain_rank",
        "branch_rank",
        "revenue_change",
    )


def branch_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales, exact distinct buyers, revenue and units by branch and month.

    Includes yearly and chain-wide totals.
    """
    db = open_tables(spark, source)
    receipts = facts.branch_receipts(db).withColumns(
        {"year": F.year("sale_date"), "month": month("sale_date")}
    )
    monthly_totals = (
        receipts.join(facts.units_per(db, "sale_id"), "sale_id", "left")
        .groupBy(*_BRANCH_MONTH)
        .agg(
            count("*").alias("sales"),
            *[F.sum(name).alias(name) for name in ("total", "units")],
        )
    )

    def count_buyers(scope: str) -> Column:
        return (
            when(grouping("month") == 0, sum_or_zero(f"new_to_{scope}_month"))
            .when(grouping("year") == 0, sum_or_zero(f"new_to_{scope}_year"))
            .otherwise(sum_or_zero(f"new_to_{scope}"))
        )

    is_branch = grouping("branch_id") == 0
    return (
        facts.group_by_branch_and_period(
            union_by_name([monthly_totals, _new_buyers(receipts)])
        )
        .agg(
            sum_or_zero("sales").alias("sales"),
            when(is_branch, count_buyers("branch"))
            .otherwise(count_buyers("chain"))
            .alias("buyers"),
            sum_or_zero("total").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            sum_or_zero("units").alias("units"),
        )
        .select(
            *facts.branch_and_period_labels(), "sales", "buyers", "revenue", "units"
        )
    )


def _new_buyers(receipts: DataFrame) -> DataFrame:
    """Count new buyers per branch and month, for each scope and period.

    The scope is the branch or chain, and the period is all time, the year or the month. A buyer is
    attributed to exactly one branch and month within each rollup group, so the counts are additive.
    """
    visits = (
        receipts.select("customer_id", *_BRANCH_MONTH)
        .dropna(subset="customer_id")
        .distinct()
    )
    new_buyer_flags = {}
    for scope, keys in {"branch": ["branch_id"], "chain": []}.items():
        customer_window = Window.partitionBy("customer_id").orderBy(
            *keys, "year", "month"
        )
        key_changed = lit(False)
        levels = {"": ["customer_id", *keys], "_year": ["year"], "_month": ["month"]}
        for suffix, column_names in levels.items():
            for name in column_names:
                key_changed |= ~lag(name).over(customer_window).eqNullSafe(col(name))
            new_buyer_flags[f"new_to_{scope}{suffix}"] = key_changed
    counts = [count_if(name).alias(name) for name in new_buyer_flags]
    return visits.withColumns(new_buyer_flags).groupBy(*_BRANCH_MONTH).agg(*counts)


def _seller_months(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(col("total").isNotNull())
        .groupBy(month_start("sale_date").alias("month"), "seller_id")
        .agg(count("*").alias("sales"), F.sum("total").alias("revenue"))
    )
