"""Product sales reports: per-SKU statistics and top-selling models, sizes and colors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from horma.functions.numbers import percent, format_percent, rounded_ratio
from horma.operators.rows import literal_rows, top_n, number_small_result, union_by_name
from horma.plans import facts
from horma.sources.retail import Source, Tables, open_tables

STATS_VIEW = "product_sales_stats"

# Attribute report categories in display order, mapped to the SKU column used as the grouping key.
MODEL, SIZE, COLOR = "Modelo", "Talla", "Color"
ATTRIBUTES = {MODEL: "model_id", SIZE: "size_id", COLOR: "color_id"}


def register_product_stats(spark: SparkSession, source: Source) -> None:
    """Create or replace the view `product_sales_stats`, with a row for every SKU."""
    db = open_tables(spark, source)
    sku_sales = (
        db["receipt_lines"]
        .join(db["receipts"], "sale_id", "left")
        .groupBy("sku_id")
        .agg(*sales_measures())
    )
    units_per_sale = rounded_ratio(col("units"), col("sales"), 4)
    stats = (
        facts.catalog(db, "left")
        .join(sku_sales, "sku_id", "left")
        .select(
            "sku_id",
            "model",
            "color",
            "size",
            zeroifnull("units").alias("units"),
            zeroifnull("sales").alias("sales"),
            zeroifnull(units_per_sale).alias("units_per_sale"),
            "first_sale",
            "last_sale",
        )
    )
    stats.createOrReplaceTempView(STATS_VIEW)


def sales_measures() -> list[Column]:
    """Return the per-SKU aggregates. A sale has one line per SKU, so line count is sale count."""
    return [
        F.sum("quantity").alias("units"),
        count("*").alias("sales"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    ]


# Aggregate functions that merge partial results of `sales_measures`.
MERGED_MEASURES = {
    "units": F.sum,
    "sales": F.sum,
    "first_sale": F.min,
    "last_sale": F.max,
}


def product_sales_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, sale count, units per sale and sale date range for every SKU, sold or not."""
    register_product_stats(spark, source)
    return spark.table(STATS_VIEW)


def best_selling_products(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return statistics for the top SKUs by units sold, breaking ties by lowest SKU ID."""
    return top_n(product_sales_stats(spark, source), top, -col("units"), "sku_id")


def top_product_attributes(
    spark: SparkSession, source: Source, *, top: int = 5, by_units: bool = False
) -> DataFrame:
    """Return a printable report of the top models, sizes and colors, separated by blank rows.

    The report's existing business rule sorts shares as strings, so `9.50%` ranks above
    `10.20%`. Set `by_units` to rank by units sold instead.
    """
    sort_order = desc("units" if by_units else "share")
    top_attributes = _leading_attributes(open_tables(spark, source), top, sort_order)
    category = col("category")
    blank_rows = literal_rows(spark, "block", range(1, len(ATTRIBUTES))).withColumn(
        "place", lit(0)
    )
    display_columns = [
        when(category.isNull(), "").otherwise(col(column).cast("string")).alias(column)
        for column in ("category", "id", "name", "units", "share")
    ]
    report = number_small_result(
        union_by_name([top_attributes, blank_rows]), "block", "place"
    )
    return report.select("position", *display_columns)


def leading_product_attributes(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the chain-wide top models, sizes and colors by units sold, then ID, as typed rows."""
    top_attributes = _leading_attributes(open_tables(spark, source), top, desc("units"))
    return top_attributes.select(
        "category", "place", "id", "name", "units", "share_pct"
    )


def product_attribute_shares(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return each branch's top models, sizes and colors by units sold, including ties."""
    db = open_tables(spark, source)
    group_keys = ["branch_id", "category"]
    attribute_units = (
        db["receipt_lines"]
        .join(facts.branch_receipts(db), "sale_id")
        .groupBy("branch_id", "sku_id")
        .agg(F.sum("quantity").alias("units"))
        .join(db["skus"], "sku_id")
        .select("branch_id", "units", _explode_attributes())
        .groupBy(*group_keys, "id")
        .agg(F.sum("units").alias("units"))
    )
    branch_units = attribute_units.groupBy(*group_keys).agg(
        F.sum("units").alias("branch_units")
    )
    # Filtering on the rank lets each task keep only its local top N before the shuffle.
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(desc("units")))
    return (
        attribute_units.withColumn("units_rank", rank)
        .where(col("units_rank") <= top)
        .join(branch_units, group_keys)
        .withColumn("share_pct", percent(col("units"), col("branch_units")))
        .drop("branch_units")
    )


def _leading_attributes(db: Tables, top: int, sort_order: Column) -> DataFrame:
    sku_units = facts.units_per(db, "sku_id")
    category = col("category")
    name = (
        when(category == MODEL, F.min("model"))
        .when(category == SIZE, F.min("size").cast("string"))
        .otherwise(F.min("color"))
    )
    # Filtering on the row number lets each task keep only its local top N before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(sort_order, "id")
    )
    return (
        facts.catalog(db, "left")
        .join(sku_units, "sku_id", "left")
        .select("*", _explode_attributes())
        .groupBy("block", "category", "id")
        .agg(name.alias("name"), F.sum("units").alias("units"))
        .dropna(subset=["name", "units"])
        .withColumn(
            "share_pct", percent(col("units"), sku_units.agg(F.sum("units")).scalar())
        )
        .withColumn("share", format_percent(col("share_pct")))
        .withColumn("place", row_number)
        .where(col("place") <= top)
    )


def _explode_attributes() -> Column:
    """Unpivot a SKU's attributes into three rows of `block`, `category` and `id`."""
    structs = [
        struct(
            lit(index).alias("block"),
            lit(category).alias("category"),
            col(key).alias("id"),
        )
        for index, (category, key) in enumerate(ATTRIBUTES.items())
    ]
    return inline(array(*structs))
