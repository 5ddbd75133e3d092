"""Recipes for joins. No hints are used: Spark picks strategies by runtime size and handles skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from horma.functions.numbers import percent
from horma.plans import facts
from horma.sources.retail import Source, open_tables


def seller_workplaces(spark: SparkSession, source: Source) -> DataFrame:
    """JOIN ... ON differently named keys: return the location of each seller's branch."""
    db = open_tables(spark, source)
    join_condition = col("branch_neighborhood_id") == col("neighborhood_id")
    seller_locations = db["sellers"].join(db["neighborhoods"], join_condition)
    return seller_locations.select("seller_id", "branch", "municipality", "state")


def sales_with_branch(spark: SparkSession, source: Source) -> DataFrame:
    """JOIN ... USING: return each sale with its seller's branch."""
    sales = facts.branch_receipts(open_tables(spark, source))
    return sales.select("sale_id", "seller_id", "branch_id", "total")


def purchase_lines_with_shoes(spark: SparkSession, source: Source) -> DataFrame:
    """Chained LEFT JOINs: return all purchase lines, even without a matching stock row or SKU.

    Spark can split skewed partitions only on the left side of a left join, so pre-aggregate the
    right side if it has many rows per key.
    """
    db = open_tables(spark, source)
    return (
        db["purchase_lines"]
        .join(db["branch_stock"].select("stock_id", "sku_id"), "stock_id", "left")
        .join(db["skus"], "sku_id", "left")
        .select("order_id", "stock_id", "quantity", "sku_id", "size", "color")
    )


def revenue_by_home_municipality(spark: SparkSession, source: Source) -> DataFrame:
    """Chained joins through a hierarchy: sum revenue by the customer's home municipality."""
    db = open_tables(spark, source)
    return (
        db["receipts"]
        .groupBy("customer_id")
        .agg(F.sum("total").alias("spend"))
        .join(db["shoppers"], "customer_id")
        .join(db["neighborhoods"], "neighborhood_id")
        .groupBy("state_code", "municipality_code")
        .agg(count("*").alias("buyers"), F.sum("spend").alias("revenue"))
    )


def pairs_purchased_and_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Scalar subquery instead of a cross join: combine total units sold and purchased."""
    db = open_tables(spark, source)
    return (
        db["receipt_lines"]
        .agg(F.sum("quantity").alias("sold"))
        .withColumn("bought", db["purchase_lines"].agg(F.sum("quantity")).scalar())
        .withColumn("sold_pct", percent(col("sold"), col("bought")))
    )


def units_by_branch_brand_and_sex(spark: SparkSession, source: Source) -> DataFrame:
    """Star join, one equi-join per dimension: sum units sold by branch, brand and customer sex."""
    db = open_tables(spark, source)
    sku_brands = facts.sku_models(db).join(db["shoe_models"], "model_id")
    sales = facts.branch_receipts(db).join(db["shoppers"], "customer_id")
    return (
        db["receipt_lines"]
        .join(sales, "sale_id")
        .groupBy("branch_id", "sex", "sku_id")
        .agg(F.sum("quantity").alias("units"))
        .join(sku_brands, "sku_id")
        .groupBy("branch_id", "brand_id", "sex")
        .agg(F.sum("units").alias("units"))
    )


def sales_with_returns(spark: SparkSession, source: Source) -> DataFrame:
    """IN (subquery) as a semi-join: find sales with at least one returned item."""
    db = open_tables(spark, source)
    return_sale_ids = (
        db["receipt_lines"].where(col("quantity") < 0).select("sale_id").distinct()
    )
    sales = db["receipts"].join(return_sale_ids, "sale_id", "left_semi")
    return sales.select("sale_id", "sale_date", "customer_id")


def skus_never_sold(spark: SparkSession, source: Source) -> DataFrame:
    """NOT IN (subquery) as an anti-join: find SKUs with no sales.

    The two forms are equivalent when neither join key is nullable.
    """
    db = open_tables(spark, source)
    sold_sku_ids = db["receipt_lines"].select("sku_id").distinct()
    unsold_skus = db["skus"].join(sold_sku_ids, "sku_id", "left_anti")
    return unsold_skus.select("sku_id", "model_id", "size", "color")


def skus_with_chain_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Join to a grouped subquery: return each stocked SKU with its chain-wide units on hand."""
    db = open_tables(spark, source)
    stock_totals = (
        db["branch_stock"].groupBy("sku_id").agg(F.sum("quantity").alias("on_hand"))
    )
    return (
        db["skus"].join(stock_totals, "sku_id").select("sku_id", "model_id", "on_hand")
    )
