"""Store receipts and their lines as bucketed tables so downstream joins avoid a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from horma.sources.buckets import BucketSpec
from horma.sources.retail import RETAIL, Source, open_tables
from horma.sources.schema import Tables
from horma.sources.store import Output, ReplaceBucketed, TableStore

SALES_TABLES = ("receipts", "receipt_lines")
DEFAULT_TABLE_PREFIX = "stored_"


def store_sales(db: Tables, store: TableStore, buckets: int | None = None) -> None:
    """Publish all receipts and lines together, bucketed by `sale_id` and sorted by primary key.

    `buckets` defaults to the number of shuffle partitions.
    """
    num_buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_specs = {
        name: BucketSpec("sale_id", num_buckets, RETAIL[name].primary_key[1:])
        for name in SALES_TABLES
    }
    store.publish(
        {name: ReplaceBucketed(db[name], bucket_specs[name]) for name in SALES_TABLES}
    )


def register_sales_tables(
    store: TableStore, prefix: str = DEFAULT_TABLE_PREFIX
) -> Tables:
    """Register the stored sales tables in the catalog with a prefix, e.g. `stored_receipts`.

    The prefix may include a database, as in "sales.". Pass the result to any report, ahead of its
    other tables. If the catalog isn't persistent, call this again in each new application.
    """
    return {name: store.name_table(name, prefix + name) for name in SALES_TABLES}


def tickets(db: Tables) -> DataFrame:
    """Return each receipt with a `lines` array sorted by SKU, empty if it has no lines."""
    line = struct("sku_id", "quantity", "subtotal")
    lines = (
        db["receipt_lines"].groupBy("sale_id").agg(collect_list(line).alias("lines"))
    )
    return (
        db["receipts"]
        .join(lines.hint("merge"), "sale_id", "left")
        .withColumn("lines", sort_array(coalesce("lines", array())))
    )


def store_sale_tickets(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    buckets: int | None = None,
    prefix: str = DEFAULT_TABLE_PREFIX,
) -> DataFrame:
    """Store sales as catalog tables bucketed by sale and return each receipt with its lines."""
    store = TableStore(spark, output)
    store_sales(open_tables(spark, source), store, buckets)
    return tickets(register_sales_tables(store, prefix))
