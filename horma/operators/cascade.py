"""Bulk deletes and key updates that cascade through a schema's foreign keys."""

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from horma.operators.constraints import normalized_key
from horma.operators.rows import union_by_name
from horma.operators.updates import remap
from horma.runtime import settle, settle_as_table
from horma.sources.schema import (
    ReferentialAction,
    Field,
    Schema,
    Table,
    Tables,
    get_parent_tables,
)

REQUEST = "request"


@dataclass(frozen=True)
class DeleteTrace:
    """Rows to delete and blocking rows, by table. Each has `request` and the primary key."""

    removed: dict[str, DataFrame]
    blockers: dict[str, DataFrame]


def trace_deletes(
    schema: Schema, tables: Tables, table_name: str, requests: DataFrame
) -> DeleteTrace:
    """Trace how deletes from `table_name` would cascade through the schema, without applying them.

    `requests` contains distinct pairs of a `request` and a primary key. Rows that reference a
    deleted row are also deleted if their foreign key cascades. Otherwise they block the request,
    even if it would also delete them through another path. Each row is counted once per request.
    """
    return trace_requests(schema, tables, {table_name: requests})


def trace_requests(schema: Schema, tables: Tables, requests: Tables) -> DeleteTrace:
    """Like `trace_deletes`, but for requests to several tables at once, keyed by table name."""
    root_deletes = {
        name: df.select(REQUEST, *schema[name].primary_key)
        for name, df in requests.items()
    }
    trace = DeleteTrace(root_deletes, {})
    for name in TopologicalSorter(get_parent_tables(schema)).static_order():
        affected_fks = [
            fk for fk in schema[name].foreign_keys if fk.parent in trace.removed
        ]
        for results, cascades in ((trace.removed, True), (trace.blockers, False)):
            child_dfs = [
                _find_child_rows(
                    schema, tables, schema[name], fk, trace.removed[fk.parent]
                )
                for fk in affected_fks
                if (fk.action is ReferentialAction.CASCADE) == cascades
            ]
            if child_dfs:
                matched = (
                    child_dfs[0]
                    if len(child_dfs) == 1
                    else union_by_name(child_dfs).distinct()
                )
                results[name] = (
                    union_by_name([results[name], matched])
                    if name in results
                    else matched
                )
                if cascades and _referencing_foreign_keys(schema, name):
                    # Materialize so that downstream tables don't each recompute this lineage.
                    results[name] = settle_as_table(results[name])
    return trace


def apply_deletes(
    schema: Schema, tables: Tables, trace: DeleteTrace
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Return the remaining rows of the affected tables. A blocked request deletes nothing.

    Also returns all blocking rows with their `table_name`, or None if no foreign key could block.
    """
    deletes, blockers = trace.removed, None
    if trace.blockers:
        blocker_dfs = [
            df.withColumn("table_name", lit(name))
            for name, df in trace.blockers.items()
        ]
        blockers = settle(union_by_name(blocker_dfs))
        blocked = settle_as_table(blockers.select(REQUEST).distinct())
        deletes = {
            name: df.join(blocked, REQUEST, "left_anti") for name, df in deletes.items()
        }
    remaining = {
        name: tables[name]
        .join(df, list(schema[name].primary_key), "left_anti")
        .select(*tables[name].columns)
        for name, df in deletes.items()
    }
    return remaining, blockers


def validate_key_changes(
    schema: Schema, tables: Tables, table_name: str, mapping: DataFrame
) -> DataFrame:
    """Add `blockers`, the number of rows blocking each `old_key` to `new_key` change."""
    blocking_refs = [
        tables[child].select(col(fk.name).alias("old_key"))
        for child, fk in _referencing_foreign_keys(schema, table_name)
        if fk.pins
    ]
    if not blocking_refs:
        return mapping.withColumn("blockers", lit(0).cast("bigint"))
    counts = (
        union_by_name(blocking_refs)
        .groupBy("old_key")
        .agg(count("*").alias("blockers"))
    )
    return settle(
        mapping.join(counts, "old_key", "left").fillna(0, subset=["blockers"])
    )


def apply_key_changes(
    schema: Schema, tables: Tables, table_name: str, validated_changes: DataFrame
) -> dict[str, DataFrame]:
    """Apply the unblocked key changes to `table_name` and cascade them to its child tables."""
    allowed = validated_changes.where(col("blockers") == 0)
    updated = {
        table_name: remap(tables[table_name], schema[table_name].id_column, allowed)
    }
    for child, fk in _referencing_foreign_keys(schema, table_name):
        if not fk.pins:
            updated[child] = remap(updated.get(child, tables[child]), fk.name, allowed)
    return updated


def _referencing_foreign_keys(schema: Schema, parent: str) -> list[tuple[str, Field]]:
    return [
        (table.name, fk)
        for table in schema.values()
        for fk in table.foreign_keys
        if fk.parent == parent
    ]


def _find_child_rows(
    schema: Schema, tables: Tables, child: Table, fk: Field, parent_rows: DataFrame
) -> DataFrame:
    """Return the request and primary key of `child` rows that reference `parent_rows` via `fk`."""
    parent = schema[fk.parent]
    parent_keys = parent_rows.select(
        REQUEST, normalized_key(parent.field(parent.id_column)).alias("_target")
    )
    child_keys = tables[child.name].select(
        *child.primary_key, normalized_key(fk).alias("_target")
    )
    return child_keys.join(parent_keys, "_target").select(REQUEST, *child.primary_key)
