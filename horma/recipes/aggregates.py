"""Recipes for aggregation, sorting and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    sort_array,
    struct,
    to_json,
    year,
)

from horma.functions.numbers import rounded_ratio, sum_where
from horma.functions.text import full_name
from horma.plans import facts
from horma.sources.retail import Source, open_tables


def revenue_by_year_and_seller(spark: SparkSession, source: Source) -> DataFrame:
    """SUM ... GROUP BY a column and an expression: sum revenue by year and seller."""
    return (
        open_tables(spark, source)["receipts"]
        .groupBy(year("sale_date").alias("year"), "seller_id")
        .agg(F.sum("total").alias("revenue"))
    )


def sales_grand_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregates without GROUP BY: compute grand totals over all receipt lines."""
    return open_tables(spark, source)["receipt_lines"].agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("subtotal").alias("revenue"),
    )


def recorded_totals_per_seller(spark: SparkSession, source: Source) -> DataFrame:
    """COUNT(*) vs. COUNT(column): count each seller's sales and those with a non-null total."""
    by_seller = open_tables(spark, source)["receipts"].groupBy("seller_id")
    return by_seller.agg(count("*").alias("sales"), count("total").alias("with_total"))


def customers_per_seller(spark: SparkSession, source: Source) -> DataFrame:
    """COUNT(DISTINCT): compute the exact number of distinct customers per seller.

    Rows are shuffled by both seller and customer, which limits skew from high-volume sellers.
    """
    by_seller = open_tables(spark, source)["receipts"].groupBy("seller_id")
    return by_seller.agg(count_distinct("customer_id").alias("customers"))


def customer_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """MIN and MAX: return the range of sale dates and sale totals for each customer."""
    by_customer = open_tables(spark, source)["receipts"].groupBy("customer_id")
    return by_customer.agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.min("total").alias("smallest"),
        F.max("total").alias("largest"),
    )


def average_spend_per_buyer(spark: SparkSession, source: Source) -> DataFrame:
    """AVG over a grouped subquery: compute mean spend per buyer, to six decimals as in MySQL."""
    return (
        open_tables(spark, source)["receipts"]
        .groupBy("customer_id")
        .agg(F.sum("total").alias("spend"))
        .agg(
            count("spend").alias("buyers"),
            rounded_ratio(F.sum("spend"), count("spend"), 6).alias("average_spend"),
        )
    )


def pairs_sold_and_returned(spark: SparkSession, source: Source) -> DataFrame:
    """SUM(CASE ...): sum units sold and returned per SKU in a single pass."""
    quantity = col("quantity")
    by_sku = open_tables(spark, source)["receipt_lines"].groupBy("sku_id")
    return by_sku.agg(
        sum_where(quantity > 0, quantity).alias("sold"),
        (-sum_where(quantity < 0, quantity)).alias("returned"),
    )


def regular_customers(
    spark: SparkSession, source: Source, *, min_sales: int = 12
) -> DataFrame:
    """HAVING: return customers with at least `min_sales` sales."""
    by_customer = open_tables(spark, source)["receipts"].groupBy("customer_id")
    return by_customer.agg(count("*").alias("sales")).where(col("sales") >= min_sales)


def seller_revenue_with_names(spark: SparkSession, source: Source) -> DataFrame:
    """Functionally dependent columns: return each seller's revenue, name and branch.

    Spark rejects ungrouped columns, so they are joined in after the aggregation.
    """
    db = open_tables(spark, source)
    revenue = db["receipts"].groupBy("seller_id").agg(F.sum("total").alias("revenue"))
    enriched = revenue.join(db["sellers"], "seller_id")
    return enriched.select(
        "seller_id", full_name().alias("seller"), "branch", "revenue"
    )


def branches_holding_each_sku(spark: SparkSession, source: Source) -> DataFrame:
    """GROUP_CONCAT(DISTINCT name ORDER BY id): list the branches that have each SKU in stock.

    The size of each list is bounded by the number of branches.
    """
    branches = sort_array(collect_set(struct("branch_id", "branch")))
    return (
        open_tables(spark, source)["branch_stock"]
        .where(col("quantity") > 0)
        .groupBy("sku_id")
        .agg(array_join(array_distinct(branches["branch"]), "; ").alias("branches"))
    )


def model_variants_json(spark: SparkSession, source: Source) -> DataFrame:
    """JSON_ARRAYAGG: collect each model's variants into a JSON array.

    Duplicate variants are collapsed into a count to bound the array size.
    """
    variants = sort_array(collect_list(struct("size_id", "color_id", "skus")))
    return (
        open_tables(spark, source)["skus"]
        .groupBy("model_id", "size_id", "color_id")
        .agg(count("*").alias("skus"))
        .groupBy("model_id")
        .agg(to_json(variants).alias("variants"))
    )


def stock_report(spark: SparkSession, source: Source) -> DataFrame:
    """ORDER BY several keys in mixed directions: sort stock by branch, then descending quantity."""
    stock = open_tables(spark, source)["branch_stock"].drop("branch")
    return stock.orderBy("branch_id", desc("quantity"), "stock_id")


def largest_sales(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """ORDER BY ... LIMIT: return the largest sales, breaking ties by sale ID.

    Each task emits only its local top N rows.
    """
    sales = open_tables(spark, source)["receipts"].select(
        "sale_id", "sale_date", "total"
    )
    return sales.orderBy(desc_nulls_last("total"), "sale_id").limit(top)


def daily_goods_flow(spark: SparkSession, source: Source) -> DataFrame:
    """UNION ALL: combine the daily totals of units ordered and units sold."""
    db = open_tables(spark, source)

    def sum_daily_units(
        lines: DataFrame, date_column: str, direction: str
    ) -> DataFrame:
        by_day = lines.groupBy(col(date_column).alias("day"))
        return by_day.agg(
            lit(direction).alias("direction"), F.sum("quantity").alias("units")
        )

    ordered_units = sum_daily_units(
        facts.purchase_order_lines(db), "order_date", "ordered"
    )
    return ordered_units.unionByName(
        sum_daily_units(facts.dated_lines(db), "sale_date", "sold")
    )
