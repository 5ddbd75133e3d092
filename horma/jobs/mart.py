"""A denormalized table of sale lines, so reports and dashboards don't need joins.

The lines are shuffled twice, by sale and by SKU, carrying only numeric values. String columns are
joined in by the write tasks, so each month partition has one file per write task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from horma.functions.dates import month_label
from horma.runtime import run_concurrently, scratch_scope, setting, settle_as_table
from horma.sources.retail import RETAIL, Source, open_tables
from horma.sources.store import Output, Replace, TableStore

MART_TABLE = "sales_mart"
ORPHAN_LINES_TABLE = "lines_without_receipt"

# Maximum month partitions a task writes concurrently before it falls back to sorting by month.
OPEN_MONTHS = 64

_SALE_COLUMNS = ["sale_date", "customer_id", "seller_id"]
_PRODUCT_COLUMNS = ["model_id", "size", "color", "model", "brand", "list_price"]
_BRANCH_COLUMNS = ["branch_id", "branch"]
_AREA_COLUMNS = ["municipality_code", "municipality", "state_code", "state"]


def build_sales_mart(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish every sale line with its product, branch and customer area, partitioned by month.

    Columns from an unmatched SKU, model, seller, customer or neighborhood are null. Lines with no
    matching receipt go to `lines_without_receipt` instead. Both tables are overwritten.
    """
    db = open_tables(spark, source)
    store = TableStore(spark, output)
    lines = db["receipt_lines"]
    receipts = db["receipts"].select("sale_id", *_SALE_COLUMNS)
    models = db["shoe_models"].withColumnRenamed("name", "model")
    with scratch_scope():
        sellers, branches = _dictionary_encode(
            db["sellers"], "seller_id", "branch_code", _BRANCH_COLUMNS
        )
        neighborhoods, areas = _dictionary_encode(
            db["neighborhoods"], "neighborhood_id", "area_code", _AREA_COLUMNS
        )
        customer_areas = db["shoppers"].join(neighborhoods, "neighborhood_id")
        lookups = {
            "products": db["skus"]
            .join(models, "model_id", "left")
            .select("sku_id", *_PRODUCT_COLUMNS),
            "homes": customer_areas.select("customer_id", "area_code"),
            "unknown": _find_unmatched_sale_ids(lines, receipts),
        }
        # Materialize the lookups so Spark broadcasts them if small and splits skewed keys if not.
        materialized = run_concurrently(
            spark, {n: partial(settle_as_table, lookups[n]) for n in lookups}
        )
        sales = receipts.join(sellers, "seller_id", "left")
        mart = (
            lines.join(
                sales.join(materialized["homes"], "customer_id", "left"), "sale_id"
            )
            .join(materialized["products"], "sku_id", "left")
            # Small enough to broadcast: one row per branch and one per municipality.
            .join(broadcast(branches), "branch_code", "left")
            .join(broadcast(areas), "area_code", "left")
            .select(
                *RETAIL["receipt_lines"].columns,
                *_SALE_COLUMNS,
                *_PRODUCT_COLUMNS,
                *_BRANCH_COLUMNS,
                *_AREA_COLUMNS
            )
            .withColumn("sale_month", month_label("sale_date"))
        )
        orphan_lines = lines.join(
            materialized["unknown"], expr("sale_id <=> unknown_id"), "left_semi"
        )
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_MONTHS)
        ):
            store.publish(
                {
                    MART_TABLE: Replace(mart, partition_by=["sale_month"]),
                    ORPHAN_LINES_TABLE: Replace(orphan_lines),
                }
            )
    return store[MART_TABLE]


def _dictionary_encode(
    df: DataFrame, key_column: str, code_column: str, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode `columns`, returning the key-to-code and code-to-values mappings."""
    dictionary = settle_as_table(
        df.groupBy(*columns).agg(F.min(key_column).alias(code_column))
    )
    join_conditions = [df[name].eqNullSafe(dictionary[name]) for name in columns]
    return (
        df.join(dictionary, join_conditions).select(key_column, code_column),
        dictionary,
    )


def _find_unmatched_sale_ids(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the distinct sale IDs in `lines` with no matching receipt, as `unknown_id`."""
    sale_ids = lines.select(col("sale_id").alias("unknown_id")).distinct()
    return sale_ids.join(receipts, col("unknown_id") == col("sale_id"), "left_anti")
