"""UPDATE and MERGE for immutable tables: each takes a snapshot and returns the next one."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull


def update_where(df: DataFrame, condition: Column, **assignments: Column) -> DataFrame:
    """Set columns on the rows that meet `condition`. All expressions see the old values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def apply_deltas(
    target: DataFrame, deltas: DataFrame, key: str, column: str
) -> DataFrame:
    """Sum the deltas by `key` and add them to `column` in the matching target rows."""
    delta_totals = deltas.groupBy(key).agg(F.sum(column).alias("_delta"))
    return (
        target.join(delta_totals, key, "left")
        .withColumn(column, col(column) + zeroifnull("_delta"))
        .select(*target.columns)
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Drop all target rows whose keys appear in `updates` or `deletes`, then append `updates`."""
    stale = updates.select(*keys)
    if deletes is not None:
        stale = stale.union(deletes.select(*keys))
    return (
        target.join(stale, list(keys), "left_anti")
        .select(*target.columns)
        .unionByName(updates)
    )


def remap(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map `column` from `old_key` to `new_key` using `mapping`, keeping unmatched values."""
    lookup = mapping.select(
        col("old_key").alias(column), col("new_key").alias("_new_key")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_new_key", column))
        .select(*df.columns)
    )


def merge_summaries(
    existing: DataFrame,
    increment: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge two summaries by `keys`. `aggs` maps each column to its aggregate function."""
    return (
        increment.unionByName(existing.select(*increment.columns))
        .groupBy(*keys)
        .agg(*[agg(name).alias(name) for name, agg in aggs.items()])
    )
