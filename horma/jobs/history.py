"""Point-in-time views of the stock ledger at the end of any day.

No snapshots are stored. Past states are rebuilt by rolling back the current tables using the logs,
so a change costs only the rows it touches, and file compaction doesn't alter history.

A day's cutoff is the last change dated on or before it, and the day includes all changes up to that
one. Rejected and no-op updates also count when determining days and cutoffs.
"""

import json
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from horma.functions.enums import PENDING, order_status, status_is
from horma.jobs.ledger import (
    BEFORE_ALL,
    PROCESSED_UPDATES_TABLE,
    AUDIT_LOG_TABLE,
    ORDERS_TABLE,
    STOCK_TABLE,
    TURN,
    StockLedger,
    turn,
)
from horma.jobs.restock import confirm_in
from horma.operators.rows import union_by_name
from horma.plans.order_status import EVENT_ORDER
from horma.runtime import scratch_scope
from horma.sources.retail import Source
from horma.sources.store import Output

_METRIC_COLUMNS = ("on_hand", "out_of_stock", "pending")

# Sort key for an order's status changes. It differs from sorting by `turn` alone only when an
# update arrives late, after a more recent manual confirmation.
_POSTING_ORDER_COLUMNS = ("version", "turn")


class DailyCutoff(NamedTuple):
    """A day and the sequence position (`turn`) of the last change it includes."""

    day: date
    seq: int
    by_hand: int


class StockHistory:
    """Stock history stored in `output`, initialized from the orders and stock in `source`."""

    def __init__(self, spark: SparkSession, source: Source, output: Output = None):
        self.ledger = StockLedger(spark, source, output)
        self.store = self.ledger.store

    def add_updates(self, updates: DataFrame) -> None:
        """Apply status updates and stock counts in event order, skipping those already processed.

        An update older than one already applied to its order is rejected as stale. An update that
        belongs before an applied stock count, or vice versa, raises `LedgerConflictError`.
        """
        with scratch_scope():
            self.store.publish(
                self.ledger.effects_of(updates, EVENT_ORDER, with_counts=True)
            )

    def confirm(
        self, order_id: int, at: datetime | None = None, actor: str | None = None
    ) -> None:
        """Confirm an order if pending, effective from `at` or the last recorded day if later."""
        confirm_in(self.ledger, order_id, at, actor)

    def compact(self) -> None:
        self.store.compact()

    def closes(self) -> list[DailyCutoff]:
        """Return the cutoff of each day with a change, in order. Collects only one row per day."""
        daily_max_positions = sorted(
            self.store[PROCESSED_UPDATES_TABLE]
            .groupBy("day")
            .agg(F.max("turn"))
            .collect()
        )
        running_max = accumulate((tuple(row[1]) for row in daily_max_positions), max)
        return [
            DailyCutoff(row.day, *position)
            for row, position in zip(daily_max_positions, running_max)
        ]

    def as_of(self, day: date) -> dict[str, DataFrame]:
        """Return the orders, stock and audit log as of the end of `day`, keyed by table name."""
        cutoffs = [cutoff for cutoff in self.closes() if cutoff.day <= day]
        _, seq, manual_seq = (
            cutoffs[-1] if cutoffs else DailyCutoff(day, BEFORE_ALL, -1)
        )
        is_after_cutoff = col("turn") > turn(lit(seq), manual_seq)
        later_log, later_updates = (
            self.store.since(name, TURN, seq).where(is_after_cutoff)
            for name in (AUDIT_LOG_TABLE, PROCESSED_UPDATES_TABLE)
        )
        quantity_deltas = _added(later_log, [])
        statuses = (
            later_updates.dropna(subset="old_status")
            .groupBy("order_id")
            .agg(
                min_by("old_status", struct(*_POSTING_ORDER_COLUMNS)).alias(
                    "status_then"
                )
            )
        )
        return {
            ORDERS_TABLE: self.ledger.orders.join(statuses, "order_id", "left")
            .withColumn("status", coalesce("status_then", "status"))
            .drop("status_then", "last_seq"),
            STOCK_TABLE: self.ledger.stock.join(quantity_deltas, "stock_id", "left")
            .withColumn("quantity", col("quantity") - zeroifnull("added"))
            .drop("added"),
            AUDIT_LOG_TABLE: self.ledger.log.where(~is_after_cutoff),
        }

    def daily_positions(self) -> DataFrame:
        """Return units on hand, out-of-stock rows and units on order per branch and daily cutoff.

        Metrics are computed as current values minus later changes, so each table is scanned a fixed
        number of times regardless of the number of days.
        """
        cutoffs, stock = self.closes(), self.ledger.stock
        current_index = lit(len(cutoffs))
        cutoff_index = _find_cutoff_index(cutoffs).alias("close_no")
        # The running sum goes back in time: current values first, then each day's reversed deltas.
        current_metrics = stock.select(
            "branch_id",
            current_index.alias("close_no"),
            col("quantity").alias("on_hand"),
            _out_of_stock_flag(col("quantity")).alias("out_of_stock"),
        )
        branch_cutoffs = stock.select("branch_id").distinct()
        branch_cutoffs = branch_cutoffs.withColumn(
            "close_no", explode(sequence(lit(0), current_index))
        )
        deltas = self._stock_steps(cutoff_index), self._pending_steps(
            cutoff_index, current_index
        )
        daily_deltas = (
            union_by_name([current_metrics, *deltas, branch_cutoffs])
            .groupBy("branch_id", "close_no")
            .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS])
        )
        day = get(
            _typed_literal([str(cutoff.day) for cutoff in cutoffs], "array<date>"),
            "close_no",
        )
        metrics = [
            F.sum(name).over(_later_cutoffs_window("branch_id")).alias(name)
            for name in _METRIC_COLUMNS
        ]
        return daily_deltas.select(day.alias("day"), "branch_id", *metrics).dropna(
            subset="day"
        )

    def _stock_steps(self, cutoff_index: Column) -> DataFrame:
        """Return daily rollback deltas. Each stock row's window holds at most one row per day."""
        delta = col("added")
        closing_quantity = col("quantity") - zeroifnull(
            F.sum(delta).over(_later_cutoffs_window("stock_id"))
        )
        return (
            _added(self.ledger.log, [cutoff_index])
            .join(self.ledger.stock, "stock_id")
            .select(
                "branch_id",
                "close_no",
                (-delta).alias("on_hand"),
                (
                    _out_of_stock_flag(closing_quantity - delta)
                    - _out_of_stock_flag(closing_quantity)
                ).alias("out_of_stock"),
            )
        )

    def _pending_steps(self, cutoff_index: Column, current_index: Column) -> DataFrame:
        """Return current pending quantities and the deltas that roll back each day's updates."""

        def build_pending_state(status_column: str) -> Column:
            is_pending = order_status(status_column).eqNullSafe(PENDING).cast("long")
            return struct(*_POSTING_ORDER_COLUMNS, is_pending.alias("is_pending"))

        next_state = F.min("first").over(_later_cutoffs_window("order_id"))
        latest_state = F.max("last").over(Window.partitionBy("order_id"))
        before = least("first", next_state)
        after = coalesce(next_state, latest_state)
        rollback_deltas = (
            self.store[PROCESSED_UPDATES_TABLE]
            .dropna(subset="old_status")
            .groupBy("order_id", cutoff_index)
            .agg(
                F.min(build_pending_state("old_status")),
                F.max(build_pending_state("new_status")),
            )
            .toDF("order_id", "close_no", "first", "last")
            .select(
                "order_id",
                "close_no",
                (before.is_pending - after.is_pending).alias("sign"),
            )
            .where(col("sign") != 0)
        )
        pending_orders = self.ledger.orders.where(status_is(PENDING)).select(
            "order_id", current_index, lit(1)
        )
        return (
            rollback_deltas.union(pending_orders)
            .join(self.ledger.source["purchase_lines"], "order_id")
            .groupBy("stock_id", "close_no")
            .agg(F.sum(col("sign") * col("quantity")).alias("pending"))
            .join(self.ledger.stock, "stock_id")
            .select("branch_id", "close_no", "pending")
        )


def daily_stock_position(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the updates to the stored history and return each branch's end-of-day positions."""
    history = StockHistory(spark, source, output)
    history.add_updates(history.ledger.source["row_updates"])
    return history.daily_positions()


def _added(audit_log: DataFrame, extra_group_columns: list[Column]) -> DataFrame:
    return audit_log.groupBy(
        col("record_id").alias("stock_id"), *extra_group_columns
    ).agg(F.sum(col("new_quantity") - col("old_quantity")).alias("added"))


def _find_cutoff_index(cutoffs: list[DailyCutoff]) -> Column:
    """Return the number of cutoffs before a row's `turn`, using binary search."""
    positions = [{"seq": cutoff.seq, "by_hand": cutoff.by_hand} for cutoff in cutoffs]
    positions = _typed_literal(positions, "array<struct<seq: bigint, by_hand: int>>")
    strides = [2**power for power in range(len(cutoffs).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        is_before = get(positions, index + stride - 1) < col("turn")
        return when(is_before, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def _later_cutoffs_window(partition_key: str) -> WindowSpec:
    window = Window.partitionBy(partition_key).orderBy(desc("close_no"))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _out_of_stock_flag(quantity: Column) -> Column:
    return (quantity <= 0).cast("long")


def _typed_literal(values: list, sql_type: str) -> Column:
    return from_json(lit(json.dumps(values)), sql_type)
