"""Repair key violations in a database that was loaded with constraint checks disabled."""

import os
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from horma.operators.constraints import normalized_key, row_key, verify_keys
from horma.operators.rows import union_by_name
from horma.runtime import run_concurrently, scratch_scope, settle_as_table
from horma.sources.counters import Counters, next_ids, seed_counters
from horma.sources.dump import load_tables
from horma.sources.dump_files import read_dump
from horma.sources.dump_schema import DUMP
from horma.sources.retail import Source, open_tables
from horma.sources.schema import Table, Tables, get_parent_tables
from horma.sources.store import Output, TableStore
from horma.sources.text_files import read_landing_lines

REPAIRS_TABLE = "repairs"
REMOVED_ROWS_TABLE = "removed_rows"

ORPHAN = "orphan"
MERGED = "merged"
REPOINTED = "repointed"


def repair_dump(
    spark: SparkSession, folder: str | os.PathLike, output: Output = None
) -> DataFrame:
    """Load the database from a folder of dump files and run `repair_tables` on it."""
    tables = load_tables(lines := read_dump(spark, folder))
    return repair_tables(
        tables, TableStore(spark, output), seed_counters(tables, lines)
    )


def dump_repair_constraints(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the landed dump with duplicates merged and orphans removed; return the repairs."""
    tables = load_tables(
        lines := read_landing_lines(open_tables(spark, source), "dump")
    )
    return repair_tables(
        tables, TableStore(spark, output), seed_counters(tables, lines)
    )


def repair_tables(
    tables: Tables, store: TableStore, counters: Counters | None = None
) -> DataFrame:
    """Repair the 20 tables in dependency order, verify all keys, and publish them together.

    Foreign keys to a merged parent are remapped to the surviving row. Orphan rows are removed. Rows
    that then share a key are deduplicated, keeping the one with the lowest original primary key.
    The `removed_rows` table records each removed row's values and the key it violated. Returns
    `repairs`, which lists every removed or changed row under its original key.
    """
    with scratch_scope():
        repair_plans: dict[str, DataFrame] = {}
        sorter = TopologicalSorter(get_parent_tables(DUMP))
        sorter.prepare()
        while ready := sorter.get_ready():
            tasks = {
                name: partial(
                    _plan_table_repairs, DUMP[name], tables[name], dict(repair_plans)
                )
                for name in ready
            }
            repair_plans |= run_concurrently(store.spark, tasks)
            sorter.done(*ready)

        is_removed = col("broken_key").isNotNull()
        repaired = {
            name: repair_plans[name].where(~is_removed).select(DUMP[name].columns)
            for name in DUMP
        }
        verify_keys(DUMP, repaired)
        changes = settle_as_table(
            union_by_name(
                plan.select(lit(name).alias("table_name"), "*").drop(
                    *DUMP[name].columns
                )
                for name, plan in repair_plans.items()
            ).where(col("action").isNotNull())
        )
        repair_log = changes.select("table_name", "row_key", "action", "survivor_key")
        store.replace(
            {
                **repaired,
                REPAIRS_TABLE: repair_log,
                REMOVED_ROWS_TABLE: changes.where(is_removed),
            },
            next_ids=counters or next_ids(tables),
        )
    return store[REPAIRS_TABLE]


def _plan_table_repairs(table: Table, rows: DataFrame, judged: Tables) -> DataFrame:
    """Remap foreign keys using the parents' plans in `judged`, and add each row's repair action."""
    rows = rows.withColumns(
        {"row_key": row_key(table), "original": struct(table.columns)}
    )
    rows = rows.withColumn("dangling", lit(None).cast("string"))
    for foreign_key in table.foreign_keys:
        parent = DUMP[foreign_key.parent]
        parent_keys = judged[foreign_key.parent].where(
            ~col("action").eqNullSafe(ORPHAN)
        )
        parent_keys = parent_keys.select(
            normalized_key(parent.field(parent.id_column)).alias("target"),
            col("survivor_key").cast(foreign_key.domain.sql_type).alias("successor"),
        )
        dangling_key = coalesce(
            "dangling", when(col("target").isNull(), foreign_key.name)
        )
        rows = (
            rows.join(parent_keys, normalized_key(foreign_key) == col("target"), "left")
            .withColumns(
                {
                    foreign_key.name: coalesce("successor", foreign_key.name),
                    "dangling": dangling_key,
                }
            )
            .drop("target", "successor")
        )

    dedup_key = table.unique_key or table.primary_key
    is_merged = col("survivor_key").isNotNull()
    action = (
        when(col("dangling").isNotNull(), ORPHAN)
        .when(is_merged, MERGED)
        .when(col("original") != struct(table.columns), REPOINTED)
    )
    violated_key = coalesce("dangling", when(is_merged, ",".join(dedup_key)))
    original_values = array(
        [col("original")[name].cast("string") for name in table.columns]
    )
    return settle_as_table(
        _add_survivor_keys(rows, table, dedup_key).select(
            *table.columns,
            "row_key",
            action.alias("action"),
            "survivor_key",
            violated_key.alias("broken_key"),
            when(violated_key.isNotNull(), original_values).alias("values"),
        )
    )


def _add_survivor_keys(
    rows: DataFrame, table: Table, dedup_key: tuple[str, ...]
) -> DataFrame:
    """Add `survivor_key`, which points each duplicate on `dedup_key` to the row it merges into."""
    if not table.unique_key and not any(table.field(name).parent for name in dedup_key):
        return rows.withColumn("survivor_key", lit(None).cast("string"))
    is_eligible = col("dangling").isNull()
    for name in dedup_key:
        is_eligible &= col(name).isNotNull()
    key_struct = struct(
        [normalized_key(table.field(name)).alias(name) for name in dedup_key]
    )
    keyed_rows = rows.withColumn("clash", when(is_eligible, key_struct))
    original_pk = struct([col("original")[name] for name in table.primary_key])
    survivors = (
        keyed_rows.where(is_eligible)
        .groupBy("clash")
        .agg(
            min_by("row_key", original_pk).alias("survivor_key"),
            count("*").alias("rivals"),
        )
        .where("rivals > 1")
    )
    return keyed_rows.join(settle_as_table(survivors), "clash", "left").withColumn(
        "survivor_key", nullif("survivor_key", "row_key")
    )
