"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    row_number,
    translate,
    xxhash64,
    zeroifnull,
)

from horma.runtime import settle_as_table

BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 64


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def materialize_lookup_table(
    df: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Materialize a lookup table to join with the corpus, adding a broadcast hint if it is small.

    Larger tables use a shuffle join. `extra_bytes` is the per-row size of string and collection
    columns, which is added to the size estimate.
    """
    lookup_df = settle_as_table(df)
    row_bytes = _ROW_BYTES + (
        lit(0) if extra_bytes is None else zeroifnull(extra_bytes)
    )
    estimated_bytes = lookup_df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(lookup_df) if estimated_bytes <= BROADCAST_BYTES else lookup_df


def merge_result_columns(
    side: str, column_names: Sequence[str], **results: Column
) -> list[Column]:
    """Return `column_names` from the alias or struct `side`, merged with `results`.

    Each result replaces the column of the same name, or is appended if there is none.
    """
    columns = {
        name.lower(): col(f"{side}.`{name.replace('`', '``')}`")
        for name in column_names
    }
    return list(
        (
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions to parallelize costly work on few rows."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def sample_per_label(
    docs_df: DataFrame, labels_df: DataFrame, per_label: int
) -> DataFrame:
    """Sample up to `per_label` documents by hash for each label in `labels_df` (doc_id, label).

    Returns `label`, `text`, `place` (the 1-based rank within the label's sample) and `labelled`
    (the number of documents with that label). Sampling shuffles only ids. Null ids, null labels
    and null or empty texts are dropped first, and (doc_id, label) pairs are deduplicated.
    """
    texts_df = docs_df.select("doc_id", "text").where(col("text") != "")
    valid_labels_df = settle_as_table(
        labels_df.select("doc_id", "label")
        .dropna()
        .join(texts_df, "doc_id", "left_semi")
        .distinct()
    )
    counts_df = materialize_lookup_table(
        valid_labels_df.groupBy("label").agg(count("*").alias("labelled"))
    )
    hash_bucket = pmod(xxhash64("doc_id"), "labelled")
    label_window = Window.partitionBy("label").orderBy(hash_bucket, "doc_id")
    sampled_ids_df = (
        valid_labels_df.join(counts_df, "label")
        # Prefilter by hash bucket so each window partition holds at most roughly this many rows.
        .where(hash_bucket < 2 * per_label + 100)
        .withColumn("place", row_number().over(label_window))
        .where(col("place") <= per_label)
    )
    return (
        texts_df.join(materialize_lookup_table(sampled_ids_df), "doc_id")
        .groupBy("label", "place", "labelled")
        .agg(F.min("text").alias("text"))
    )
