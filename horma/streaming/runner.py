"""Shared streaming helpers for reading file sources and applying each micro-batch exactly once.

A stream keeps its state in its published tables, not in Spark's state store. No watermark is
needed, so late data is never dropped. Each batch's tables are committed atomically with its id.
"""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from horma.runtime import scratch_scope
from horma.sources.retail import DECLARED_TABLES
from horma.sources.store import Change, TableStore

CHECKPOINT = "_checkpoint"

Inbox = str | os.PathLike


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all new files in one batch and stops.

    `every` sets a processing-time interval, such as "1 minute", to poll for files until stopped.
    `files_per_batch` caps the batch size, so a backlog is processed in steps, oldest files first.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # Raise maxFileAge: by default, Spark ignores files a week older than the newest one.
        return spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
        )


DEFAULT_TRIGGER = TriggerConfig()


def read_inbox(
    spark: SparkSession, inbox: Inbox, table: str, config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    return (
        config.reader(spark)
        .schema(DECLARED_TABLES[table].ddl)
        .parquet(os.fspath(inbox))
    )


def start_store_stream(
    stream_df: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    config: TriggerConfig,
    **notes: str,
) -> StreamingQuery:
    """Start a query that commits each batch's changes and `notes`, resuming from its checkpoint."""
    if "last_batch" in store.notes and not store.folder.holds(CHECKPOINT):
        raise RuntimeError(
            f"{store.folder.path} has lost its {CHECKPOINT} and can't resume."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip committed batches: Spark replays a batch if it stopped before checkpointing it.
        if batch_id > store.notes.get("last_batch", -1):
            with scratch_scope():
                store.publish(build_changes(batch_df), last_batch=batch_id, **notes)

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (store.folder / CHECKPOINT).path)
        .trigger(**trigger)
        .start()
    )
