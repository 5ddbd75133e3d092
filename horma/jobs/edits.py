"""Delete and re-key specific rows of a store database, enforcing its referential actions.

Each request is validated independently against the original tables, so order and duplicates don't
matter. All 20 tables are published atomically, together with the requests that weren't applied.
"""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    split,
    struct,
    when,
)

from horma.functions.domains import MAX_ID
from horma.functions.text import fold
from horma.operators.cascade import REQUEST, apply_key_changes, trace_requests
from horma.operators.constraints import row_key
from horma.operators.rows import union_by_name
from horma.runtime import scratch_scope, settle_as_table
from horma.sources.counters import (
    AUTO_INCREMENT_TABLES,
    Counters,
    max_counters,
    next_ids,
    seed_counters,
)
from horma.sources.dump import load_tables
from horma.sources.dump_files import read_dump
from horma.sources.dump_schema import DUMP
from horma.sources.schema import ID, Tables
from horma.sources.store import Output, TableStore

BLOCKING_ROWS_TABLE = "blocking_rows"
DELETED_ROWS_TABLE = "deleted_rows"
UNKNOWN_REQUESTS_TABLE = "unknown_requests"
CHANGED_IDS_TABLE = "changed_ids"
REJECTED_REQUESTS_TABLE = "refused_requests"

DELETE_REQUEST_SCHEMA = "table_name string, row_key string"
REKEY_REQUEST_SCHEMA = "table_name string, old_id bigint, new_id bigint"

Requests = DataFrame | Iterable[tuple]

_ROW_KEY_COLUMNS = ["table_name", "row_key"]


def delete_from_dump(
    spark: SparkSession,
    folder: str | os.PathLike,
    requests: Requests,
    output: Output = None,
) -> TableStore:
    """Run `delete_rows` on the database loaded from a folder of dump files."""
    tables = load_tables(lines := read_dump(spark, folder))
    requests = _to_dataframe(spark, requests, DELETE_REQUEST_SCHEMA)
    return delete_rows(tables, requests, output, seed_counters(tables, lines))


def rekey_dump(
    spark: SparkSession,
    folder: str | os.PathLike,
    requests: Requests,
    output: Output = None,
) -> TableStore:
    """Run `rekey_rows` on the database loaded from a folder of dump files."""
    tables = load_tables(lines := read_dump(spark, folder))
    requests = _to_dataframe(spark, requests, REKEY_REQUEST_SCHEMA)
    return rekey_rows(tables, requests, output, seed_counters(tables, lines))


def delete_rows(
    tables: Tables,
    requests: DataFrame,
    output: Output = None,
    counters: Counters | None = None,
) -> TableStore:
    """Delete the requested rows, cascade to dependent rows, and publish the tables.

    Each request has a `table_name` and a `row_key` (the comma-separated primary key values). It
    deletes nothing if any row it would remove is referenced by a non-cascading foreign key.
    Also publishes `deleted_rows`, `blocking_rows` with the `request` that each blocks, and
    `unknown_requests`. The id `counters`, which default to those of `tables`, are unchanged.
    """
    store = TableStore(requests.sparkSession, output)
    with scratch_scope():
        requested_keys = requests.select(
            *_ROW_KEY_COLUMNS, fold("row_key").alias("wanted")
        ).distinct()
        existing_keys = union_by_name(
            tables[name].select(
                lit(name).alias("table_name"), row_key(table).alias("stored")
            )
            for name, table in DUMP.items()
        ).withColumn("wanted", fold("stored"))
        joined = settle_as_table(
            requested_keys.join(existing_keys, ["table_name", "wanted"], "left")
        )
        matched_keys = (
            joined.select("table_name", "stored").toDF(*_ROW_KEY_COLUMNS).dropna()
        )
        affected_rows = settle_as_table(_find_affected_rows(tables, matched_keys))

        blocking_rows = affected_rows.where("blocks").drop("blocks")
        unblocked = affected_rows.join(
            blocking_rows.select(REQUEST).distinct(), REQUEST, "left_anti"
        )
        deleted = settle_as_table(
            unblocked.select(_ROW_KEY_COLUMNS).distinct(), partition_by="table_name"
        )
        updated_tables = dict(tables)
        for name in _collect_table_names(deleted):
            deleted_keys = deleted.where(col("table_name") == name)
            updated_tables[name] = tables[name].join(
                deleted_keys, row_key(DUMP[name]) == deleted_keys.row_key, "left_anti"
            )
        store.replace(
            {
                **{name: updated_tables[name] for name in DUMP},
                DELETED_ROWS_TABLE: deleted.select(_ROW_KEY_COLUMNS),
                BLOCKING_ROWS_TABLE: blocking_rows,
                UNKNOWN_REQUESTS_TABLE: joined.where(col("stored").isNull()).select(
                    _ROW_KEY_COLUMNS
                ),
            },
            next_ids=counters or next_ids(tables),
        )
    return store


def rekey_rows(
    tables: Tables,
    requests: DataFrame,
    output: Output = None,
    counters: Counters | None = None,
) -> TableStore:
    """Update the requested ids, cascade to referencing rows, and publish the tables.

    Each request has a `table_name`, an `old_id` and a `new_id`. Applied requests are published as
    `changed_ids`, and rejected ones as `refused_requests` with the first `reason` that applies:

    - `unknown_row`: the old id doesn't exist, or the table has no single id column.
    - `unfit_id`: the new id is null or outside the column's range.
    - `contradictory`: another request has the same old or the same new id.
    - `blocked`: a foreign key with no referential action references the old id.
    - `taken`: a row already has or references the new id, even if it is also being re-keyed.
    """
    store = TableStore(requests.sparkSession, output)
    with scratch_scope():
        validated = settle_as_table(_validate_rekey_requests(tables, requests))
        accepted = validated.where(col("reason").isNull()).drop("reason")
        updated_tables = {name: tables[name] for name in DUMP}
        for name in _collect_table_names(accepted):
            table_requests = accepted.where(col("table_name") == name)
            key_changes = table_requests.selectExpr(
                "old_id AS old_key", "new_id AS new_key", "0 AS blockers"
            )
            updated_tables |= apply_key_changes(DUMP, updated_tables, name, key_changes)
        rejected = validated.where(col("reason").isNotNull())
        min_next_ids = dict(
            accepted.groupBy("table_name").agg(F.max("new_id") + 1).collect()
        )
        store.replace(
            {
                **updated_tables,
                CHANGED_IDS_TABLE: accepted,
                REJECTED_REQUESTS_TABLE: rejected,
            },
            next_ids=max_counters(counters or next_ids(tables), min_next_ids),
        )
    return store


def id_usage(tables: Tables) -> DataFrame:
    """Return every `id` that exists in a `table_name` or appears in a foreign key to that table.

    `parent_ids` holds the ids that the row references, or null if the row doesn't exist.
    `referring_rows` counts references to the id, and `pinned` is true if any restricts updates.
    """
    primary_keys = [
        tables[name].select(
            lit(name).alias("table_name"),
            col(DUMP[name].id_column).alias("id"),
            array([key.name for key in DUMP[name].foreign_keys if key.domain == ID])
            .cast("array<bigint>")
            .alias("parent_ids"),
        )
        for name in AUTO_INCREMENT_TABLES
    ]
    references = [
        tables[name].selectExpr(
            f"'{key.parent}' AS table_name", f"{key.name} AS id", f"{key.pins} AS pins"
        )
        for name, table in DUMP.items()
        for key in table.foreign_keys
        if key.parent in AUTO_INCREMENT_TABLES
    ]
    return (
        union_by_name([union_by_name(primary_keys), union_by_name(references)])
        .groupBy("table_name", "id")
        .agg(
            F.max("parent_ids").alias("parent_ids"),
            count("pins").alias("referring_rows"),
            bool_or("pins").alias("pinned"),
        )
    )


def _find_affected_rows(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each `request` paired with every row that it would delete or that `blocks` it."""

    def parse_request_keys(name: str) -> DataFrame:
        primary_key = DUMP[name].primary_key
        key_values = split("row_key", ",", len(DUMP[name].primary_key))
        key_columns = [
            key_values[index]
            .try_cast(DUMP[name].field(column).domain.sql_type)
            .alias(column)
            for index, column in enumerate(primary_key)
        ]
        table_requests = requests.where(col("table_name") == name).distinct()
        return table_requests.select(
            struct(*_ROW_KEY_COLUMNS).alias(REQUEST), *key_columns
        )

    # With no requests, trace one table anyway so the empty result has the expected schema.
    root_keys = {
        name: parse_request_keys(name)
        for name in _collect_table_names(requests) or AUTO_INCREMENT_TABLES[:1]
    }
    trace = trace_requests(DUMP, tables, root_keys)
    return union_by_name(
        df.select(REQUEST, lit(name), row_key(DUMP[name]), lit(is_blocking)).toDF(
            REQUEST, *_ROW_KEY_COLUMNS, "blocks"
        )
        for rows_by_table, is_blocking in (
            (trace.removed, False),
            (trace.blockers, True),
        )
        for name, df in rows_by_table.items()
    )


def _validate_rekey_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    enriched = distinct_requests = settle_as_table(
        requests.select("table_name", "old_id", "new_id").distinct()
    )
    usage = settle_as_table(id_usage(tables))
    for side in ("old", "new"):
        join_keys = ["table_name", f"{side}_id"]
        request_counts = distinct_requests.groupBy(join_keys).agg(
            count("*").alias("requests")
        )
        id_stats = request_counts.join(
            usage.withColumnRenamed("id", join_keys[1]), join_keys, "left"
        )
        id_stats = id_stats.select(
            *join_keys, struct(id_stats.drop(*join_keys).columns).alias(side)
        )
        enriched = enriched.join(id_stats, join_keys, "left")
    reason = (
        when(col("old.parent_ids").isNull(), "unknown_row")
        .when(~coalesce(col("new_id").between(0, MAX_ID), lit(False)), "unfit_id")
        .when(greatest("old.requests", "new.requests") > 1, "contradictory")
        .when(col("old.pinned"), "blocked")
        .when(col("new.referring_rows").isNotNull(), "taken")
    )
    return enriched.select(*distinct_requests.columns, reason.alias("reason"))


def _collect_table_names(df: DataFrame) -> list[str]:
    return sorted(df.agg(collect_set("table_name")).first()[0])


def _to_dataframe(spark: SparkSession, requests: Requests, schema: str) -> DataFrame:
    if isinstance(requests, DataFrame):
        return requests
    return spark.createDataFrame(list(requests), schema)
