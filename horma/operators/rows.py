"""Helpers for building, combining and ranking result DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame with one row per literal value."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def number_small_result(df: DataFrame, *order: Column | str) -> DataFrame:
    """Prepend a 1-based `position` column to a small result, in ascending `order`.

    All rows are collected into one array. Use `ordered.number_rows` if they grow with the data.
    """
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    collected = df.agg(sort_array(collect_list(entry)).alias("entries"))
    return collected.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias("position"), "col.*"
    )


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first `n` rows in ascending `order`, numbered. Each task emits at most `n`."""
    return number_small_result(df.orderBy(*order).limit(n), *order)
