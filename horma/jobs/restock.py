"""Batch jobs that update purchase orders and stock.

Each job publishes its tables atomically and is idempotent when rerun on the same output.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by

from horma.functions.enums import PENDING, order_status, status_is
from horma.jobs.ledger import (
    POSTED_COUNTS_TABLE,
    AUDIT_LOG_TABLE,
    ORDERS_TABLE,
    REJECTED_UPDATES_TABLE,
    REPAIR,
    RESTOCK,
    STOCK_TABLE,
    LedgerConflictError,
    StockLedger,
    turn,
)
from horma.operators.rows import literal_rows, union_by_name
from horma.operators.updates import update_where
from horma.plans.order_status import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    STALE,
    get_rejected_updates,
    replay_updates,
    validate_status_updates,
    status_periods,
    with_last_seq,
)
from horma.runtime import scratch_scope, settle, settle_as_table
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, Replace, TableStore, Upsert


def confirm_pending_orders(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    order_id: int | None = None,
    at: datetime | None = None,
    actor: str | None = None,
) -> DataFrame:
    """Confirm one or all pending orders and return their lines with the stock before and after.

    Only orders confirmed by this run are returned, so a rerun returns no rows. The audit log records
    `at` and `actor`, which default to the current time and user.
    """
    ledger = StockLedger(spark, source, output)
    previous_log_id = ledger.last_log_id
    confirm_in(ledger, order_id, at, actor)

    entries = ledger.store.since(AUDIT_LOG_TABLE, "log_id", previous_log_id + 1)
    entries = entries.withColumnRenamed("record_id", "stock_id")
    opening_balances = entries.groupBy("stock_id").agg(
        min_by("old_quantity", "log_id").alias("opening")
    )
    stock = ledger.rows_for(STOCK_TABLE, entries.select("stock_id")).join(
        opening_balances, "stock_id"
    )
    return (
        entries.join(
            ledger.rows_for(ORDERS_TABLE, entries.select("order_id")), "order_id"
        )
        .join(stock, "stock_id")
        .select(
            "order_id",
            "stock_id",
            "order_date",
            "status",
            (col("new_quantity") - col("old_quantity")).cast("int").alias("ordered"),
            col("opening").alias("on_hand_before"),
            col("quantity").alias("on_hand_after"),
        )
    )


def confirm_in(
    ledger: StockLedger, order_id: int | None, at: datetime | None, actor: str | None
) -> None:
    """Confirm and publish the given order if pending, or all pending orders if no ID is given."""
    if order_id is None:
        orders = ledger.orders
    else:
        order_keys = literal_rows(ledger.store.spark, "order_id", [order_id])
        orders = ledger.rows_for(ORDERS_TABLE, order_keys).where(
            col("order_id") == order_id
        )
    with scratch_scope():
        ledger.store.publish(
            ledger.confirming(orders.where(status_is(PENDING)), at, actor)
        )


def apply_order_statuses(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Set each order's status from its latest valid update.

    Stock is not updated, so this job and the stock ledger reject each other's output folders.
    """
    db = open_tables(spark, source)
    store = TableStore(spark, output)
    if AUDIT_LOG_TABLE in store:
        raise LedgerConflictError(
            f"The orders in {store.folder.path} change only along with the stock."
        )
    orders = with_last_seq(
        store[ORDERS_TABLE] if ORDERS_TABLE in store else db[ORDERS_TABLE]
    )
    updates = db["row_updates"].dropDuplicates(["seq"])
    latest_updates = settle(
        updates.select("order_id", "seq", order_status("new_status").alias("status"))
        .dropna()
        .groupBy("order_id")
        .agg(
            count("*").alias("updates"),
            F.max("seq").alias("seq"),
            max_by("status", "seq").alias("new_status"),
        )
    )
    is_newer = coalesce(col("seq") > col("last_seq"), col("seq").isNotNull())
    merged = update_where(
        orders.join(latest_updates, "order_id", "left"),
        is_newer,
        status=col("new_status"),
        last_seq=col("seq"),
    )
    rejected_updates = get_rejected_updates(validate_status_updates(updates, orders))
    store.publish(
        {
            ORDERS_TABLE: Replace(merged.select(*orders.columns)),
            REJECTED_UPDATES_TABLE: Upsert(rejected_updates, ["seq"]),
        }
    )
    return (
        db[ORDERS_TABLE]
        .select("order_id", col("status").alias("status_before"))
        .join(store[ORDERS_TABLE], "order_id")
        .join(latest_updates, "order_id", "left")
        .fillna({"updates": 0})
        .select("order_id", "status_before", "status", "updates", "last_seq")
    )


def restock_on_confirm(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay status updates in event order and return the restock totals for each stock row."""
    return _replay_updates(spark, source, output).restock_account()


def stock_audit_log(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay status updates in event order and return the audit log entries for restocks."""
    return _replay_updates(spark, source, output).restock_entries()


def stock_count_audit(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay status updates and stock counts together and return the stock audit log."""
    ledger = _replay_updates(spark, source, output, with_counts=True)
    return ledger.log.drop("log_id", "table_name", "order_id", "turn")


def late_update_repair(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Correct stock quantities that are wrong because the live ledger skipped late updates.

    `source` holds the full feed and the initial tables. `output` is the live ledger, which is first
    brought up to date. Only orders with a stale update are then replayed in event order, and their
    expected restocks are reconciled against their logged restocks and any earlier repairs.
    A ledger with stock counts is rejected, since a count may already include the missed quantity.
    """
    ledger = StockLedger(spark, source, output)
    if POSTED_COUNTS_TABLE in ledger.store:
        raise LedgerConflictError(
            f"{ledger.store.folder.path} holds stock counts and can't be repaired."
        )
    updates = ledger.source["row_updates"]
    ledger.store.publish(ledger.effects_of(updates, ARRIVAL_ORDER))

    affected_orders = (
        ledger.store[REJECTED_UPDATES_TABLE]
        .where(col("reason") == STALE)
        .select("order_id")
    )
    affected_orders = settle_as_table(affected_orders.distinct())
    history = updates.dropDuplicates(["seq"]).join(
        affected_orders, "order_id", "left_semi"
    )
    history = history.withColumn("turn", turn(col("seq")))
    replayed = replay_updates(
        validate_status_updates(history, ledger.source[ORDERS_TABLE]), EVENT_ORDER
    )
    feed_restocks = ledger.log.where((col("cause") == RESTOCK) & col("seq").isNotNull())
    reversals = union_by_name(
        [
            feed_restocks.join(affected_orders, "order_id", "left_semi"),
            _get_repair_entries(ledger),
        ]
    ).select(
        col("record_id").alias("stock_id"),
        (col("old_quantity") - col("new_quantity")).alias("delta"),
    )
    corrections = (
        union_by_name([ledger.restocks(replayed.where("confirms")), reversals])
        .groupBy("stock_id")
        .agg(F.sum("delta").alias("delta"))
        .where(col("delta") != 0)
    )
    ledger.store.publish(ledger.correcting(corrections))

    correction = F.sum(col("new_quantity") - col("old_quantity"))
    true_quantity = max_by("new_quantity", "log_id")
    return (
        _get_repair_entries(ledger)
        .groupBy(col("record_id").alias("stock_id"))
        .agg(
            (true_quantity - correction).alias("live_quantity"),
            true_quantity.alias("true_quantity"),
            correction.alias("correction"),
        )
    )


def order_status_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish `order_status_history`: the periods that each order spent in each status."""
    db = open_tables(spark, source)
    periods = status_periods(
        db[ORDERS_TABLE], db["row_updates"].dropDuplicates(["seq"])
    )
    store = TableStore(spark, output)
    store.publish({"order_status_history": Replace(periods)})
    return store["order_status_history"]


def _replay_updates(
    spark: SparkSession, source: Source, output: Output, with_counts: bool = False
) -> StockLedger:
    ledger = StockLedger(spark, source, output)
    ledger.store.publish(
        ledger.effects_of(ledger.source["row_updates"], EVENT_ORDER, with_counts)
    )
    return ledger


def _get_repair_entries(ledger: StockLedger) -> DataFrame:
    return ledger.log.where(col("cause") == REPAIR)
