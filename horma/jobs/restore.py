"""Restore a store database from a SQL dump, audit its constraints and append new orders."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    size,
    try_add,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from horma.functions.dates import month_label
from horma.functions.domains import specs_by_table
from horma.functions.numbers import sum_where
from horma.operators.constraints import orphan_rows, find_unique_key_violations
from horma.operators.ordered import number_rows
from horma.operators.rows import literal_rows, union_by_name
from horma.runtime import scratch_scope, settle
from horma.sources import dump
from horma.sources.counters import max_counters, next_ids, seed_counters
from horma.sources.dump_files import read_dump
from horma.sources.dump_schema import DUMP
from horma.sources.retail import RETAIL, Source, open_tables
from horma.sources.store import Append, Output, Replace, TableStore
from horma.sources.text_files import read_landing_lines, unpack_landing_files

QUARANTINE_TABLE = "quarantine"
LOAD_STATS_TABLE = "load_account"
DUMP_ORDERS_TABLE = "pedidos"
APPENDED_ORDERS_TABLE = "appended_orders"
REJECTED_ORDERS_TABLE = "rejected_orders"
IMPORTED_CUSTOMERS_TABLE = "imported_customers"
REJECTED_CUSTOMERS_TABLE = "refused_customers"

_APPEND_LOG_TABLES = (APPENDED_ORDERS_TABLE, REJECTED_ORDERS_TABLE)
_INCREMENTAL_LOAD_TABLES = (
    *_APPEND_LOG_TABLES,
    IMPORTED_CUSTOMERS_TABLE,
    REJECTED_CUSTOMERS_TABLE,
)


def restore_dump(
    spark: SparkSession, folder: str | os.PathLike, output: Output = None
) -> DataFrame:
    """Restore the dump files in `folder` as 20 typed tables, overwriting any existing ones.

    Valid records are deduplicated by primary key, keeping the first in file order. Unique and
    foreign keys aren't enforced. Rejected records go to the `quarantine` table with their origin
    and rejection reason. Returns load statistics for each table.
    """
    store = TableStore(spark, output)
    restore_lines(read_dump(spark, folder), store)
    return store[LOAD_STATS_TABLE]


def restore_lines(lines: DataFrame, store: TableStore) -> None:
    """Parse dump lines and publish the tables, id counters, quarantine and load statistics."""
    with scratch_scope():
        records = dump.classify_tuples(lines)
        tables = {
            LOAD_STATS_TABLE: _compute_load_stats(records),
            QUARANTINE_TABLE: dump.get_rejected_records(records),
        }
        tables |= {name: dump.get_loaded_table(records, name) for name in DUMP}
        # A restore overwrites incrementally loaded rows, so truncate their log tables too.
        tables |= {
            name: store[name].where("false")
            for name in _INCREMENTAL_LOAD_TABLES
            if name in store
        }
        store.replace(tables, next_ids=lambda: seed_counters(tables, lines))


def load_database_dump(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Restore the landed dump as 20 typed tables and return loaded and rejected record counts."""
    return restore_dump(
        spark, unpack_landing_files(open_tables(spark, source), "dump"), output
    )


def load_dump_sales(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the landed dump's sales as the `receipts` table, partitioned by month."""
    lines = dump.filter_insert_lines(
        read_landing_lines(open_tables(spark, source), "dump"), "ventas"
    )
    records = dump.classify_tuples(lines)
    receipts = (
        dump.get_loaded_table(records, "ventas")
        .toDF(*RETAIL["receipts"].columns)
        .withColumn("sale_month", month_label("sale_date"))
        # Rebalance to avoid small files while still splitting a skewed month across tasks.
        .hint("rebalance", "sale_month")
    )
    store = TableStore(spark, output)
    store.publish(
        {
            "receipts": Replace(receipts, partition_by=["sale_month"]),
            QUARANTINE_TABLE: Replace(dump.get_rejected_records(records)),
        }
    )
    return store["receipts"]


def append_orders(
    lines: DataFrame, store: TableStore, by_counter: bool = False
) -> DataFrame:
    """Append orders from the named-column INSERT statements in `lines` to a restored database.

    Orders get consecutive ids in file order, starting after the current maximum. With `by_counter`,
    ids start at the stored counter instead, so the id of a deleted order is never reused. The
    append is idempotent: records that an earlier run accepted or rejected are skipped. Returns all
    orders appended so far, with their origin.
    """
    schema = DUMP[DUMP_ORDERS_TABLE]
    input_fields = [field for field in schema.fields if field.name != schema.id_column]
    records = dump.parse_insert_tuples(lines, DUMP_ORDERS_TABLE, named_columns=True)
    if APPENDED_ORDERS_TABLE in store:
        processed = union_by_name(
            store[name].select(*dump.ORIGIN_COLUMNS) for name in _APPEND_LOG_TABLES
        )
        records = records.join(processed, dump.ORIGIN_COLUMNS, "left_anti")
    validated = settle(dump.validate_named_tuples(records, input_fields))
    is_valid = col("reason").isNull()
    accepted = validated.where(is_valid).select(
        *dump.cast_fields(input_fields), *dump.ORIGIN_COLUMNS
    )
    counters = next_ids(store)
    first_id = (
        counters
        if by_counter
        else seed_counters({DUMP_ORDERS_TABLE: store[DUMP_ORDERS_TABLE]})
    )[DUMP_ORDERS_TABLE]
    orders = number_rows(
        accepted, schema.id_column, dump.ORIGIN_COLUMNS, after=first_id - 1
    )
    store.publish(
        {
            DUMP_ORDERS_TABLE: Append(orders.drop(*dump.ORIGIN_COLUMNS)),
            APPENDED_ORDERS_TABLE: Append(
                orders.select(schema.id_column, *dump.ORIGIN_COLUMNS)
            ),
            REJECTED_ORDERS_TABLE: Append(validated.where(~is_valid)),
        },
        next_ids=max_counters(counters, seed_counters({DUMP_ORDERS_TABLE: orders})),
    )
    appended = store[DUMP_ORDERS_TABLE].join(
        store[APPENDED_ORDERS_TABLE], schema.id_column
    )
    return appended.toDF(
        "order_id", "supplier_id", "order_date", "status", *dump.ORIGIN_COLUMNS
    )


def append_new_orders(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    by_counter: bool = False,
) -> DataFrame:
    """Append newly landed orders to the dump's orders, applying defaults and assigning new ids."""
    db = open_tables(spark, source)
    store = TableStore(spark, output)
    if DUMP_ORDERS_TABLE not in store:
        tables = {
            DUMP_ORDERS_TABLE: dump.read_table(
                lines := read_landing_lines(db, "dump"), DUMP_ORDERS_TABLE
            )
        }
        store.replace(tables, next_ids=seed_counters(tables, lines))
    return append_orders(read_landing_lines(db, "append"), store, by_counter)


def dump_constraint_audit(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count the rows of the landed dump that violate each unique and foreign key constraint.

    The offending rows are published as `violations`, each with the violated key and its value.
    """
    tables = dump.load_tables(read_landing_lines(open_tables(spark, source), "dump"))
    keys = _get_declared_keys(spark)
    duplicates = (
        find_unique_key_violations(DUMP, tables)
        .select("table_name", "row_id", col("key").alias("value"))
        .join(broadcast(keys.where(col("kind") == "unique")), "table_name")
    )
    orphans = orphan_rows(DUMP, tables).select(
        "table_name",
        "row_id",
        array("value").alias("value"),
        lit("foreign").alias("kind"),
        col("column_name").alias("key_columns"),
    )
    store = TableStore(spark, output)
    store.publish({"violations": Replace(union_by_name([duplicates, orphans]))})

    rows = union_by_name(
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )
    row_counts = rows.groupBy("table_name").agg(count("*").alias("checked"))
    violations = (
        store["violations"].groupBy(*keys.columns).agg(count("*").alias("violations"))
    )
    return (
        keys.join(row_counts, "table_name", "left")
        .join(violations, keys.columns, "left")
        .fillna(0)
    )


def _get_declared_keys(spark: SparkSession) -> DataFrame:
    """Return the dump schema's 36 key constraints as `table_name`, `kind` and `key_columns`."""
    keys = [
        [name, "unique", ",".join(t.unique_key)]
        for name, t in DUMP.items()
        if t.unique_key
    ]
    keys += [
        [name, "foreign", key.name]
        for name, t in DUMP.items()
        for key in t.foreign_keys
    ]
    columns = enumerate(("table_name", "kind", "key_columns"))
    return literal_rows(spark, "key", keys).select(
        *[col("key")[i].alias(name) for i, name in columns]
    )


def _compute_load_stats(records: DataFrame) -> DataFrame:
    """Count the rejected records and the loaded rows, nulls and text characters per table."""
    reason = col("reason")
    is_loaded = col("shelf") == col("table_name")
    text_lengths = zip_with(
        "fields",
        try_element_at(specs_by_table(DUMP), "table_name"),
        lambda value, spec: zeroifnull(when(spec["kind"] == "text", length(value))),
    )
    table_names = literal_rows(records.sparkSession, "table_name", DUMP)
    return (
        union_by_name([table_names, records.where(col("table_name").isin(*DUMP))])
        .groupBy("table_name")
        .agg(
            count("shelf").alias("tuples"),
            count_if(reason == dump.INVALID).alias("invalid"),
            count_if(reason == dump.DUPLICATE).alias("duplicates"),
            count_if(is_loaded).alias("loaded"),
            sum_where(is_loaded, size(F.filter("fields", isnull))).alias("null_values"),
            sum_where(is_loaded, aggregate(text_lengths, lit(0), try_add)).alias(
                "text_chars"
            ),
        )
    )
