"""Recipes for scalar string, date and numeric functions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_date,
    current_user,
    date_format,
    datediff,
    lit,
    localtimestamp,
    struct,
    substring,
    to_json,
    when,
    year,
)

from horma.functions.dates import CLOSING_DATE
from horma.functions.enums import CANCELLED, RECEIVED, status_is
from horma.functions.numbers import percent, format_percent, rounded_ratio
from horma.functions.text import full_name
from horma.sources.retail import Source, open_tables


def shopper_mailboxes(spark: SparkSession, source: Source) -> DataFrame:
    """CONCAT: build a mailbox label such as `12-B` for each shopper, or null if a part is null."""
    mailbox = concat("ext_no", lit("-"), "int_no")
    return open_tables(spark, source)["shoppers"].select(
        "customer_id", mailbox.alias("mailbox")
    )


def shopper_labels(spark: SparkSession, source: Source) -> DataFrame:
    """CONCAT_WS: build shopper names and street lines, skipping nulls but keeping empty strings."""
    return open_tables(spark, source)["shoppers"].select(
        "customer_id",
        full_name().alias("customer"),
        concat_ws(" ", "street", "ext_no", "int_no").alias("street_line"),
    )


def sales_per_hour(spark: SparkSession, source: Source) -> DataFrame:
    """SUBSTR (1-based): count sales per hour of the day."""
    hour = substring("sale_time", 1, 2).alias("hour")
    return (
        open_tables(spark, source)["receipts"]
        .groupBy(hour)
        .agg(count("*").alias("sales"))
    )


def sales_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """YEAR and MONTH: count sales per calendar month."""
    keys = [year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    return (
        open_tables(spark, source)["receipts"]
        .groupBy(*keys)
        .agg(count("*").alias("sales"))
    )


def birthdays_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """MONTHNAME: count shoppers by birth month.

    Uses `date_format` because Spark's `monthname` returns a three-letter abbreviation.
    """
    month = date_format("birth_date", "MMMM").alias("month")
    return (
        open_tables(spark, source)["shoppers"]
        .groupBy(month)
        .agg(count("*").alias("shoppers"))
    )


def open_order_ages(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """DATEDIFF: compute the age in days of each open order."""
    orders = open_tables(spark, source)["purchase_orders"].where(
        ~status_is(RECEIVED, CANCELLED)
    )
    return orders.select(
        "order_id", datediff(lit(as_of), "order_date").alias("days_open")
    )


def stamped_stock_totals(spark: SparkSession, source: Source) -> DataFrame:
    """CURDATE, NOW and USER: sum stock per branch and add date, time and user audit columns."""
    by_branch = open_tables(spark, source)["branch_stock"].groupBy("branch_id")
    return by_branch.agg(
        F.sum("quantity").alias("on_hand"),
        current_date().alias("taken_on"),
        localtimestamp().alias("taken_at"),
        current_user().alias("taken_by"),
    )


def prices_paid_per_pair(spark: SparkSession, source: Source) -> DataFrame:
    """Exact division: compute the unit price paid on each receipt line.

    Division by zero returns null, whereas Spark's `/` would raise an error.
    """
    unit_price = rounded_ratio(col("subtotal"), col("quantity"), 6)
    lines = open_tables(spark, source)["receipt_lines"]
    return lines.select("sale_id", "sku_id", unit_price.alias("price_per_pair"))


def totals_in_whole_pesos(spark: SparkSession, source: Source) -> DataFrame:
    """ROUND: round totals to whole pesos, half away from zero (`bround` rounds half to even)."""
    receipts = open_tables(spark, source)["receipts"]
    return receipts.select("sale_id", "total", F.round("total").alias("whole_pesos"))


def model_photos(
    spark: SparkSession, source: Source, *, fallback: str = "no-photo.png"
) -> DataFrame:
    """IFNULL: return each model's photo, or `fallback` if it is null."""
    picture = coalesce("photo", lit(fallback))
    return open_tables(spark, source)["shoe_models"].select(
        "model_id", picture.alias("picture")
    )


def sales_and_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """IF: classify each receipt as a sale or a refund. A null condition is treated as false."""
    receipt_type = when(col("total") < 0, "refund").otherwise("sale")
    return open_tables(spark, source)["receipts"].select(
        "sale_id", receipt_type.alias("kind")
    )


def sku_json(spark: SparkSession, source: Source) -> DataFrame:
    """JSON_OBJECT: serialize each SKU as a JSON document."""
    document = to_json(struct("model_id", "size", "color"))
    return open_tables(spark, source)["skus"].select(
        "sku_id", document.alias("document")
    )


def house_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """CAST: convert customer IDs to strings and house numbers to integers.

    Spark requires explicit casts. Non-integer house numbers become null.
    """
    return open_tables(spark, source)["shoppers"].select(
        col("customer_id").cast("string").alias("customer_code"),
        "ext_no",
        col("ext_no").try_cast("bigint").alias("house_number"),
    )


def return_rate_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Percent formatting: show the share of each SKU's lines that are returns, e.g. `12.50%`."""
    rate = percent(count_if(col("quantity") < 0), count("*"))
    by_sku = open_tables(spark, source)["receipt_lines"].groupBy("sku_id")
    return by_sku.agg(format_percent(rate).alias("return_rate"))
