"""Recipes for projections, predicates and subqueries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    count,
    like,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from horma.functions.dates import (
    CLOSING_DATE,
    HALF_YEAR_DAYS,
    is_newer_than,
    is_on_or_before,
)
from horma.functions.numbers import percent
from horma.functions.text import fold_letters
from horma.plans import facts
from horma.plans.geography import FIRST_BRANCH_AREAS
from horma.sources.retail import Source, open_tables


def purchase_line_costs(spark: SparkSession, source: Source) -> DataFrame:
    """SELECT ... AS: compute the cost of each purchase line."""
    return open_tables(spark, source)["purchase_lines"].select(
        "order_id",
        "stock_id",
        col("quantity").alias("pairs"),
        (col("quantity") * col("unit_cost")).alias("line_cost"),
    )


def large_recent_sales(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    above: int = 10_000,
) -> DataFrame:
    """Comparisons combined with AND: return large sales from the last six months.

    All predicates are pushed down to the scan.
    """
    recent = is_newer_than("sale_date", HALF_YEAR_DAYS, as_of) & is_on_or_before(
        "sale_date", as_of
    )
    receipts = open_tables(spark, source)["receipts"]
    return receipts.where(recent & (col("total") > above)).select(
        "sale_id", "sale_date", "total"
    )


def shoppers_without_interior_number(spark: SparkSession, source: Source) -> DataFrame:
    """IS NULL OR = '': return shopper addresses with a null or empty interior number."""
    is_missing = col("int_no").isNull() | (col("int_no") == "")
    shoppers = open_tables(spark, source)["shoppers"]
    return shoppers.where(is_missing).select("customer_id", "street", "ext_no")


def shoppers_beyond_branch_areas(
    spark: SparkSession, source: Source, *, exclude: Sequence[str] = FIRST_BRANCH_AREAS
) -> DataFrame:
    """NOT IN (list): return shoppers who live outside the municipalities in `exclude`.

    Municipality codes are kept as strings to preserve leading zeros.
    """
    db = open_tables(spark, source)
    other_neighborhoods = db["neighborhoods"].where(
        ~col("municipality_code").isin(list(exclude))
    )
    shoppers = db["shoppers"].join(other_neighborhoods, "neighborhood_id")
    return shoppers.select("customer_id", "municipality_code")


def emails_without_surname(spark: SparkSession, source: Source) -> DataFrame:
    """LIKE with a per-row pattern: return shoppers whose email lacks their first surname.

    These addresses may belong to someone else.
    """
    escaped_surname = regexp_replace(fold_letters(trim("surname1")), r"[\\%_]", r"\\$0")
    has_surname = like(
        fold_letters("email"), concat(lit("%"), escaped_surname, lit("%"))
    )
    shoppers = open_tables(spark, source)["shoppers"]
    return shoppers.where(~has_surname).select("customer_id", "surname1", "email")


def surname_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Case- and accent-insensitive collation: count the spelling variants of each surname."""
    spellings = open_tables(spark, source)["shoppers"].groupBy("surname1").count()
    return (
        spellings.groupBy(collate("surname1", "UNICODE_CI_AI").alias("collated"))
        .agg(
            F.min("surname1").alias("surname"),
            count("*").alias("spellings"),
            F.sum("count").alias("shoppers"),
        )
        .orderBy("collated")
        .drop("collated")
    )


def stock_levels(spark: SparkSession, source: Source, *, low: int = 3) -> DataFrame:
    """Nested CASE: classify each stock row by quantity on hand."""
    quantity = col("quantity")
    level = when(
        quantity > 0, when(quantity <= low, "low").otherwise("ample")
    ).otherwise(when(quantity == 0, "empty").otherwise("negative"))
    stock = open_tables(spark, source)["branch_stock"]
    return stock.select("stock_id", "quantity", level.alias("level"))


def sales_above_average_total(spark: SparkSession, source: Source) -> DataFrame:
    """Scalar subquery in WHERE: return sales above the mean total, compared without rounding."""
    receipts = open_tables(spark, source)["receipts"]
    totals_expr = struct(F.sum("total").alias("revenue"), count("total").alias("sales"))
    grand_totals = receipts.agg(totals_expr).scalar()
    is_above_average = col("total") * grand_totals["sales"] > grand_totals["revenue"]
    return receipts.where(is_above_average).select("sale_id", "total")


def color_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Scalar subquery in SELECT: compute each color's share of units sold without a window."""
    db = open_tables(spark, source)
    sku_units = facts.units_per(db, "sku_id")
    return (
        sku_units.join(db["skus"], "sku_id")
        .groupBy("color_id")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "share_pct", percent(col("units"), sku_units.agg(F.sum("units")).scalar())
        )
    )


def sellers_above_branch_average(spark: SparkSession, source: Source) -> DataFrame:
    """WITH (CTEs): return sellers whose revenue exceeds the per-seller average of their branch."""
    db = open_tables(spark, source)
    return spark.sql(
        """
        WITH sold AS (SELECT seller_id, sum(total) AS revenue FROM {receipts} GROUP BY seller_id),
             placed AS (SELECT seller_id, branch_id, revenue
                        FROM sold JOIN {sellers} USING (seller_id)),
             branches AS (SELECT branch_id, sum(revenue) AS together, count(revenue) AS staff
                          FROM placed GROUP BY branch_id)
        SELECT seller_id, branch_id, revenue
        FROM placed JOIN branches USING (branch_id)
        WHERE revenue * staff > together
        """,
        receipts=db["receipts"],
        sellers=db["sellers"],
    )
