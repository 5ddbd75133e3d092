"""Incrementally maintain product statistics when past sales are deleted or corrected.

Sums can be retracted by subtraction, but min and max dates can't. Each SKU's row therefore also
stores its daily units and sales, bounded in size by the number of calendar days. A correction looks
up the affected sales, subtracts their old lines from the daily totals and adds their new lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    zeroifnull,
)

from horma.functions.numbers import rounded_ratio
from horma.operators.pruning import Keys
from horma.operators.rows import union_by_name
from horma.operators.updates import upsert
from horma.runtime import run_concurrently, scratch_scope, settle_as_table
from horma.sources.retail import RETAIL
from horma.sources.schema import Tables
from horma.sources.store import TableStore, Upsert

STATS_TABLE = "product_stats"
RECEIPTS, LINES = "receipts", "receipt_lines"
METRIC_COLUMNS = ["units", "sales", "units_per_sale", "first_sale", "last_sale"]

_PRIMARY_KEYS = {name: list(RETAIL[name].primary_key) for name in (RECEIPTS, LINES)}


@dataclass(frozen=True)
class CorrectionBatch:
    """A batch of corrections: keys to delete, followed by full rows to upsert.

    Deleting a receipt cascades to its stored lines. `label` uniquely identifies the batch.
    """

    label: str
    receipts: DataFrame | None = None
    lines: DataFrame | None = None
    deleted_receipts: DataFrame | None = None
    deleted_lines: DataFrame | None = None


def summarize_sales(tables: Tables, store: TableStore) -> None:
    """Publish initial statistics for all SKUs, plus the sales that later corrections apply to.

    No-op if the store already has the statistics. Lines with an unknown receipt are counted with a
    null date; lines with an unknown SKU are not counted.
    """
    if STATS_TABLE in store:
        return
    daily_df = _aggregate_daily_sales(
        _build_line_deltas(tables[LINES], tables[RECEIPTS], 1)
    )
    lines_df = tables[LINES].withColumn("quantity", col("quantity").cast("bigint"))
    store.publish(
        {
            STATS_TABLE: Upsert(
                _build_sku_summaries(tables["skus"], daily_df), ["sku_id"]
            ),
            RECEIPTS: Upsert(tables[RECEIPTS], _PRIMARY_KEYS[RECEIPTS]),
            LINES: Upsert(lines_df, _PRIMARY_KEYS[LINES]),
        },
        summarized_at=store.version + 1,
    )


def apply_corrections(store: TableStore, batch: CorrectionBatch) -> None:
    """Publish the corrected sales and their SKU statistics, skipping already applied batches.

    Exact duplicate rows are deduplicated; conflicting rows with the same key raise an error.
    """
    applied_labels = store.notes.get("corrections", [])
    if batch.label in applied_labels:
        return
    with scratch_scope():
        receipts_df, lines_df, deleted_receipts_df, deleted_lines_df = (
            _materialize_increment(store, batch)
        )
        sale_id_dfs = [
            df.select("sale_id")
            for df in (receipts_df, lines_df, deleted_receipts_df, deleted_lines_df)
        ]
        sale_keys = Keys.of(union_by_name(sale_id_dfs))
        existing = run_concurrently(
            store.spark,
            {
                n: lambda n=n: settle_as_table(store.lookup(n, sale_keys))
                for n in _PRIMARY_KEYS
            },
        )
        cascaded_df = existing[LINES].join(deleted_receipts_df, "sale_id", "left_semi")
        deleted_lines_df = deleted_lines_df.union(
            cascaded_df.select(deleted_lines_df.columns)
        )
        new_receipts_df = upsert(
            existing[RECEIPTS],
            receipts_df,
            _PRIMARY_KEYS[RECEIPTS],
            deleted_receipts_df,
        )
        new_lines_df = upsert(
            existing[LINES], lines_df, _PRIMARY_KEYS[LINES], deleted_lines_df
        )

        line_deltas_df = union_by_name(
            [
                _build_line_deltas(existing[LINES], existing[RECEIPTS], -1),
                _build_line_deltas(new_lines_df, new_receipts_df, 1),
            ]
        )
        daily_deltas_df = settle_as_table(_aggregate_daily_sales(line_deltas_df))
        stats_df = settle_as_table(
            store.lookup(STATS_TABLE, daily_deltas_df.select("sku_id"))
        )
        daily_df = _aggregate_daily_sales(
            union_by_name([stats_df.select("sku_id", inline("days")), daily_deltas_df])
        )
        store.publish(
            {
                STATS_TABLE: Upsert(
                    _build_sku_summaries(stats_df, daily_df), ["sku_id"]
                ),
                RECEIPTS: Upsert(
                    receipts_df, _PRIMARY_KEYS[RECEIPTS], removed=deleted_receipts_df
                ),
                LINES: Upsert(lines_df, _PRIMARY_KEYS[LINES], removed=deleted_lines_df),
            },
            corrections=[*applied_labels, batch.label],
        )


def _materialize_increment(
    store: TableStore, batch: CorrectionBatch
) -> list[DataFrame]:
    """Materialize and validate the batch's four tables, using empty DataFrames for missing ones."""

    def prepare_table(df: DataFrame | None, name: str, columns: list[str]) -> DataFrame:
        empty_df = store[name].select(columns).limit(0)
        if df is None:
            return empty_df
        df = settle_as_table(df.to(empty_df.schema).distinct())
        if columns != _PRIMARY_KEYS[name]:
            if (
                duplicate_key := df.groupBy(_PRIMARY_KEYS[name])
                .count()
                .where("count > 1")
                .drop("count")
                .first()
            ):
                raise ValueError(
                    f"{batch.label} has several {name} for {duplicate_key.asDict()}."
                )
        return df

    return [
        prepare_table(batch.receipts, RECEIPTS, RETAIL[RECEIPTS].columns),
        prepare_table(batch.lines, LINES, RETAIL[LINES].columns),
        prepare_table(batch.deleted_receipts, RECEIPTS, _PRIMARY_KEYS[RECEIPTS]),
        prepare_table(batch.deleted_lines, LINES, _PRIMARY_KEYS[LINES]),
    ]


def _build_line_deltas(
    lines_df: DataFrame, receipts_df: DataFrame, sign: int
) -> DataFrame:
    """Return signed deltas per line. A sale has one line per SKU, so each counts as one sale."""
    return lines_df.join(receipts_df, "sale_id", "left").selectExpr(
        "sku_id", "sale_date", f"{sign}L * quantity AS units", f"{sign}L AS sales"
    )


def _aggregate_daily_sales(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("sku_id", "sale_date")
        .agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))
        .where("units != 0 OR sales != 0")
    )


def _build_sku_summaries(skus_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    totals_df = daily_df.groupBy("sku_id").agg(
        F.sum("units").alias("units"),
        F.sum("sales").alias("sales"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        sort_array(collect_list(struct("sale_date", "units", "sales"))).alias("days"),
    )
    units_per_sale = zeroifnull(rounded_ratio(col("units"), col("sales"), 4))
    return (
        skus_df.select("sku_id")
        .join(totals_df, "sku_id", "left")
        .fillna(0, ["units", "sales"])
        .withColumn("units_per_sale", units_per_sale)
        .select("sku_id", *METRIC_COLUMNS, "days")
    )
