"""Backfill the streaming tables by replaying historical data.

History is moved into a stream's inbox in batches, and the stream is restarted for each one, like a
scheduled job. An interrupted replay resumes with the next batch.
"""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from horma.functions.dates import CLOSING_DATE
from horma.jobs.ledger import StockLedger
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, TableStore
from horma.sources.text_files import get_landing_files, unpack
from horma.streaming import sales, stock

DEFAULT_NUM_BATCHES = 3


def stream_restock(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay status updates in arrival order and return restock totals per stock row."""
    restocks_df = _replay_into_ledger(
        spark, source, output, deliveries
    ).restock_account()
    return restocks_df.select("stock_id", "restocks", "added", "quantity")


def stream_stock_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay status updates in arrival order and return the audit log of stock changes."""
    return _replay_into_ledger(spark, source, output, deliveries).restock_entries()


def stream_dump_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the landed dump files out of order and return the latest version of each stock row."""
    store = TableStore(spark, output)
    root = store.folder / "_inbox"
    inbox = (root / "dump").make()
    files_df = get_landing_files(open_tables(spark, source), "dump")
    batch_col = _batch_number(files_df, F.hash("file_name"), deliveries)
    for batch_index in range(deliveries):
        unpack(files_df.where(batch_col == batch_index), root.path)
        if not inbox.names():
            inbox.create_text("no-files", "")
        stock.start_dump_stock_stream(store, inbox.path).awaitTermination()
    return store[stock.DUMP_STOCK].drop("line_no", "tuple_no")


def stream_branch_daily_revenue(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay receipts in entry order and return daily revenue per branch."""
    tables = open_tables(spark, source)
    store = TableStore(spark, output)
    queue = _ReplayQueue(
        store, "receipts", tables["receipts"], col("sale_id"), deliveries
    )
    _drain_queues(
        [queue],
        lambda: sales.start_daily_revenue_stream(store, queue.inbox, tables["sellers"]),
    )
    return store[sales.DAILY_REVENUE]


def stream_product_sales_stats(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay receipts and receipt lines separately and return statistics for each SKU sold."""
    tables = open_tables(spark, source)
    store = TableStore(spark, output)
    receipt_queue, line_queue = (
        _ReplayQueue(store, name, tables[name], col("sale_id"), deliveries)
        for name in ("receipts", "receipt_lines")
    )
    _drain_queues(
        [receipt_queue, line_queue],
        lambda: sales.start_product_sales_stream(
            store, receipt_queue.inbox, line_queue.inbox
        ),
    )
    stats_df = store[sales.PRODUCT_STATS]
    return stats_df.select(
        "sku_id", "units", "revenue", "sales", "first_sale", "last_sale"
    )


def stream_customer_lapses(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = CLOSING_DATE,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay receipts in entry order and return each customer's purchase sessions."""
    tables = open_tables(spark, source)
    store = TableStore(spark, output)
    queue = _ReplayQueue(
        store, "receipts", tables["receipts"], col("sale_id"), deliveries
    )
    _drain_queues(
        [queue], lambda: sales.start_customer_sessions_stream(store, queue.inbox, as_of)
    )
    return sales.customer_spells(store, as_of)


class _ReplayQueue:
    """A table split once into batches by arrival order and staged for a stream's inbox."""

    def __init__(
        self, store: TableStore, name: str, df: DataFrame, arrival: Column, parts: int
    ):
        root = store.folder / "_backlog"
        self._waiting = root / name
        self._inbox = (store.folder / "_inbox" / name).make()
        self.inbox = self._inbox.path
        if not root.holds(name):
            temp_folder = root / f"{name}-{uuid.uuid4().hex}"
            batched_df = df.withColumn("delivery", _batch_number(df, arrival, parts))
            batched_df.write.partitionBy("delivery").parquet(temp_folder.path)
            if not temp_folder.holds("delivery=0"):
                # Empty input still needs one batch so that the stream publishes its empty tables.
                df.write.parquet((temp_folder / "delivery=0").path)
            temp_folder.move_to(self._waiting)

    @property
    def waiting(self) -> list[str]:
        """The folder names of the pending batches, earliest first."""
        names = [name for name in self._waiting.names() if name.startswith("delivery=")]
        return sorted(names, key=lambda name: int(name.removeprefix("delivery=")))

    def deliver_next(self) -> None:
        for name in self.waiting[:1]:
            (self._waiting / name).move_to(self._inbox / name)


def _drain_queues(
    queues: list[_ReplayQueue], start_query: Callable[[], StreamingQuery]
) -> None:
    while True:
        for queue in queues:
            queue.deliver_next()
        start_query().awaitTermination()
        if not any(queue.waiting for queue in queues):
            return


def _batch_number(df: DataFrame, arrival: Column, num_batches: int) -> Column:
    """Assign rows to roughly equal batches, numbered from 0. Ties on `arrival` share a batch."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", quantiles, 0.01
    )
    return sum(((arrival > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))


def _replay_into_ledger(
    spark: SparkSession, source: Source, output: Output, deliveries: int
) -> StockLedger:
    ledger = StockLedger(spark, source, output)
    arrival_day = unix_date(col("arrived_at").cast("date"))
    queue = _ReplayQueue(
        ledger.store,
        "row_updates",
        ledger.source["row_updates"],
        arrival_day,
        deliveries,
    )
    _drain_queues(
        [queue], lambda: stock.start_status_updates_stream(ledger, queue.inbox)
    )
    return ledger
