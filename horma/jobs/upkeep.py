"""Maintenance jobs that backfill sale totals and incrementally refresh the per-SKU summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from horma.functions.dates import CLOSING_DATE
from horma.plans import facts
from horma.plans.products import MERGED_MEASURES, sales_measures
from horma.runtime import settle_as_table
from horma.sources.retail import Source, open_tables
from horma.sources.schema import MONEY
from horma.sources.store import Accumulate, Output, Replace, TableStore

SUMMARY_TABLE = "product_summary"
INCREMENT_TABLE = "new_sale_lines"


def backfill_sale_totals(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish `receipts` with null totals backfilled from their lines, keeping existing totals.

    A total stays null if the receipt has no lines or their sum overflows the column type.
    """
    db = open_tables(spark, source)
    receipts = db["receipts"]
    has_total = col("total").isNotNull()
    # Join only the few receipts with a null total to the lines; the rest pass through unchanged.
    missing_totals = settle_as_table(receipts.where(~has_total))
    matching_lines = db["receipt_lines"].join(missing_totals, "sale_id", "left_semi")
    backfilled = (
        missing_totals.join(
            facts.line_totals({"receipt_lines": matching_lines}), "sale_id", "left"
        )
        .withColumn("total", col("line_total").try_cast(MONEY.sql_type))
        .select(*receipts.columns)
    )
    store = TableStore(spark, output)
    store.replace({"receipts": receipts.where(has_total).unionByName(backfilled)})

    missing_flags = missing_totals.select("sale_id", lit(True).alias("was_missing"))
    origin = (
        when(~has_total, "missing")
        .when(col("was_missing"), "filled")
        .otherwise("stored")
    )
    return (
        store["receipts"]
        .join(missing_flags, "sale_id", "left")
        .select("sale_id", "sale_date", "total", origin.alias("origin"))
    )


def merge_sales(
    store: TableStore, label: str, lines: DataFrame, **extra_tables: DataFrame
) -> None:
    """Merge lines with a `sale_date` into the per-SKU summary, unless `label` is already merged.

    Each summary row records the first and last increment that modified it. Any `extra_tables` are
    published in the same step.
    """
    merged_labels = store.notes.get("increments", [])
    if label in merged_labels:
        return
    increment = (
        lines.groupBy("sku_id")
        .agg(*sales_measures())
        .withColumns(
            dict.fromkeys(
                ["first_increment", "last_increment"], lit(len(merged_labels))
            )
        )
    )
    measures = {**MERGED_MEASURES, "first_increment": F.min, "last_increment": F.max}
    changes = {name: Replace(df) for name, df in extra_tables.items()}
    changes[SUMMARY_TABLE] = Accumulate(increment, ["sku_id"], measures)
    store.publish(changes, increments=[*merged_labels, label])


def refresh_product_stats(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    since: date = CLOSING_DATE.replace(day=1),
) -> DataFrame:
    """Aggregate the sales before `since` per SKU, then merge in the rest as one increment.

    The initial load stages the later lines in a separate table, so the merge reads no other sales
    data. `action` indicates whether the increment inserted, updated or kept each row.
    """
    store = TableStore(spark, output)
    initial_label = f"before {since}"
    increment_label = f"since {since}"
    if not set(store.notes.get("increments", [])) <= {initial_label, increment_label}:
        raise ValueError(
            "The stored summary holds other increments; add to it with merge_sales."
        )
    if INCREMENT_TABLE not in store:
        lines = facts.dated_lines(open_tables(spark, source))
        is_new = col("sale_date") >= since
        merge_sales(
            store,
            initial_label,
            lines.where(~is_new),
            **{INCREMENT_TABLE: lines.where(is_new)},
        )
    merge_sales(store, increment_label, store[INCREMENT_TABLE])
    action = (
        when(col("first_increment") > 0, "inserted")
        .when(col("last_increment") > 0, "updated")
        .otherwise("kept")
    )
    return store[SUMMARY_TABLE].select(
        "sku_id", *MERGED_MEASURES, action.alias("action")
    )
