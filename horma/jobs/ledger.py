"""The stock ledger: keeps purchase orders, stock and the audit log consistent.

Two rules link the tables. An order that goes directly from pending to confirmed adds its lines to
stock. Every update of a stock row is logged, even if the quantity is unchanged.
All batch and streaming jobs write through this ledger, so they can share an output folder.
Additions can be applied in any order, but stock counts can't: an out-of-order count raises an error.

After the initial write, a change upserts only the affected orders and stock rows. Every change has
an ordering key, `turn`, which `jobs.history` uses for point-in-time reads. It is the `seq` of the
update or, for a manual change, a position after everything the ledger had processed at the time.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_user,
    date_from_unix_date,
    format_string,
    greatest,
    lit,
    localtimestamp,
    max_by,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from horma.functions.enums import CONFIRMED
from horma.operators.balances import chain_balances
from horma.operators.ordered import number_rows
from horma.operators.pruning import Keys
from horma.operators.rows import union_by_name
from horma.plans.order_status import (
    is_accepted,
    get_rejected_updates,
    replay_updates,
    validate_status_updates,
    with_last_seq,
)
from horma.runtime import settle_as_table
from horma.sources.retail import RETAIL, Source, open_tables
from horma.sources.store import Append, Change, Output, TableStore, Upsert

ORDERS_TABLE = "purchase_orders"
STOCK_TABLE = "branch_stock"
AUDIT_LOG_TABLE = "stock_audit"
REJECTED_UPDATES_TABLE = "rejected_updates"
PROCESSED_UPDATES_TABLE = "handled_updates"
POSTED_COUNTS_TABLE = "posted_counts"

# Each part of a log stores high-water marks for these expressions, so a batch can skip old parts.
TURN, DAY = "turn.seq", "unix_date(day)"
BEFORE_ALL, AFTER_ALL = -(2**63), 2**63 - 1

# Causes of a stock change.
RESTOCK = "restock"
COUNT = "count"
REPAIR = "repair"

# Rejection reasons for stock counts.
UNKNOWN_STOCK = "unknown_stock_row"
NO_QUANTITY = "no_quantity"

# Audit log consumers expect this exact table name and message, including the missing space.
AUDITED_TABLE = "inventario_sucursales"
AUDIT_MESSAGE_TEMPLATE = (
    "Inventario actualizado. Cantidad cambió de%s a %s en sucursal %s"
)


class LedgerConflictError(RuntimeError):
    """Writing to this output folder would corrupt stock quantities. Nothing has been published."""


class StockLedger:
    """The ledger stored in `output`. Reads fall back to `source` until a table is published."""

    def __init__(self, spark: SparkSession, source: Source, output: Output = None):
        self.source = open_tables(spark, source)
        self.store = TableStore(spark, output)
        if REJECTED_UPDATES_TABLE in self.store and AUDIT_LOG_TABLE not in self.store:
            raise LedgerConflictError(
                f"The orders in {self.store.folder.path} took updates without being restocked."
            )

    @property
    def orders(self) -> DataFrame:
        return with_last_seq(self._current(ORDERS_TABLE))

    @property
    def stock(self) -> DataFrame:
        return _cast_quantity_to_bigint(self._current(STOCK_TABLE))

    @property
    def log(self) -> DataFrame:
        return self.store[AUDIT_LOG_TABLE]

    @property
    def last_log_id(self) -> int:
        return self.store.highest(AUDIT_LOG_TABLE, "log_id") or 0

    def rows_for(self, table_name: str, keys: DataFrame) -> DataFrame:
        """Look up orders or stock rows by key, or return all source rows if none are published."""
        df = (
            self.store.lookup(table_name, keys)
            if table_name in self.store
            else self.source[table_name]
        )
        return (
            with_last_seq(df)
            if table_name == ORDERS_TABLE
            else _cast_quantity_to_bigint(df)
        )

    def effects_of(
        self, updates: DataFrame, order: Sequence[str], with_counts: bool = False
    ) -> dict[str, Change]:
        """Build the table changes for a feed's status updates and, optionally, its stock counts.

        Each `seq` is processed once, so duplicate rows, reruns and overlapping feeds are safe.
        """
        orders = self.rows_for(ORDERS_TABLE, updates.select("order_id"))
        new_updates = self._unhandled(updates).withColumn("turn", turn(col("seq")))
        validated = replay_updates(validate_status_updates(new_updates, orders), order)
        if with_counts:
            validated = union_by_name([validated, self._screen_counts(new_updates)])
        validated = settle_as_table(validated)

        movements = self.restocks(validated.where("confirms"))
        accepted = validated.where(is_accepted())
        old_status = when(is_accepted(), coalesce("previous", "stored_spelling"))
        changes = {
            REJECTED_UPDATES_TABLE: Append(get_rejected_updates(validated)),
            PROCESSED_UPDATES_TABLE: self._journal(
                validated, to_date("changed_at"), old_status, col("status")
            ),
        }
        if with_counts:
            counts = accepted.where(col("order_id").isNull()).select(
                "stock_id",
                *_movement_metadata_columns(COUNT),
                col("new_quantity").alias("set_to"),
            )
            movements = union_by_name([movements, counts])
            changes[POSTED_COUNTS_TABLE] = Append(
                counts.select("stock_id", "turn"), marks=[TURN]
            )
            self._refuse_overtaken(counts, AUDIT_LOG_TABLE)
        self._refuse_overtaken(movements, POSTED_COUNTS_TABLE)

        latest_updates = accepted.groupBy("order_id").agg(
            max_by("status", "seq").alias("status"), F.max("seq").alias("last_seq")
        )
        updated_orders = orders.drop("status", "last_seq").join(
            latest_updates, "order_id"
        )
        return (
            changes
            | self._updating(ORDERS_TABLE, updated_orders)
            | self.postings(movements, order)
        )

    def confirming(
        self,
        pending_orders: DataFrame,
        at: datetime | None = None,
        actor: str | None = None,
    ) -> dict[str, Change]:
        """Build the table changes that manually confirm the given pending orders in the ledger."""
        confirmations = settle_as_table(
            pending_orders.withColumns(self.by_hand(at, actor))
        )
        confirmed_orders = confirmations.select(pending_orders.columns).withColumn(
            "status", lit(CONFIRMED)
        )
        return {
            PROCESSED_UPDATES_TABLE: self._journal(
                confirmations, self._open_day(), col("status"), lit(CONFIRMED)
            ),
            **self._updating(ORDERS_TABLE, confirmed_orders),
            **self.postings(self.restocks(confirmations), ["order_id"]),
        }

    def correcting(self, corrections: DataFrame) -> dict[str, Change]:
        """Build the table changes that add a `delta` to each `stock_id` as a repair."""
        null_order_id = lit(None).cast("bigint")
        null_status = lit(None).cast("string")
        metadata = {"cause": lit(REPAIR), "order_id": null_order_id, **self.by_hand()}
        movements = settle_as_table(corrections.withColumns(metadata))
        journal = self._journal(movements, self._open_day(), null_status, null_status)
        return {PROCESSED_UPDATES_TABLE: journal, **self.postings(movements, order=[])}

    def by_hand(
        self, at: datetime | None = None, actor: str | None = None
    ) -> dict[str, Column]:
        """Return the metadata columns for the next manual change (one not from the feed)."""
        timestamp = (
            localtimestamp()
            if at is None
            else lit(at.isoformat()).cast("timestamp_ntz")
        )
        max_seq = self.store.highest(PROCESSED_UPDATES_TABLE, TURN)
        return {
            "seq": lit(None).cast("bigint"),
            "turn": turn(
                lit(BEFORE_ALL if max_seq is None else max_seq), self.store.version + 1
            ),
            "changed_at": timestamp,
            "arrived_at": timestamp,
            "actor": current_user() if actor is None else lit(actor),
        }

    def restocks(self, confirmations: DataFrame) -> DataFrame:
        """Return one stock movement per order line for each confirmation."""
        order_keys = Keys.of(confirmations.select("order_id"))
        lines = self.source["purchase_lines"].where(order_keys.in_spans)
        return (
            confirmations.select("order_id", *_movement_metadata_columns(RESTOCK))
            .join(lines.drop("unit_cost"), "order_id")
            .withColumnRenamed("quantity", "delta")
        )

    def postings(self, movements: DataFrame, order: Sequence[str]) -> dict[str, Change]:
        """Build the table changes for movements sorted by `order`, skipping unknown stock rows.

        A movement has `stock_id`, `delta` or `set_to`, `cause`, `seq`, `turn`, `order_id`,
        `changed_at` and `actor`.
        """
        if STOCK_TABLE in self.store:
            movements = settle_as_table(movements)
        stock = self.rows_for(STOCK_TABLE, movements.select("stock_id"))
        opening_balances = stock.selectExpr(
            "stock_id", "quantity AS opening", "struct(*) AS row"
        )
        running_balances = chain_balances(
            movements.join(opening_balances, "stock_id"), "stock_id", order
        )
        entries = number_rows(
            running_balances, "log_id", [*order, "stock_id"], after=self.last_log_id
        )
        unchanged_columns = [
            col("row")[name].alias(name) for name in stock.drop("quantity").columns
        ]
        updated_stock = entries.groupBy(unchanged_columns).agg(
            max_by("after", "log_id").alias("quantity")
        )
        audit_log = entries.select(
            "seq",
            col("stock_id").alias("record_id"),
            "log_id",
            lit(AUDITED_TABLE).alias("table_name"),
            "cause",
            "order_id",
            col("changed_at").alias("event_time"),
            col("before").alias("old_quantity"),
            col("after").alias("new_quantity"),
            format_string(
                AUDIT_MESSAGE_TEMPLATE, "before", "after", "row.branch_id"
            ).alias("description"),
            "actor",
            "turn",
        )
        return {
            **self._updating(STOCK_TABLE, updated_stock),
            AUDIT_LOG_TABLE: Append(audit_log, marks=["log_id", TURN]),
        }

    def restock_account(self) -> DataFrame:
        """Return each published stock row with the count and sum of its logged restocks."""
        entries_by_stock = self.log.groupBy(col("record_id").alias("stock_id"))
        restock_delta = when(
            col("cause") == RESTOCK, col("new_quantity") - col("old_quantity")
        )
        restock_totals = entries_by_stock.agg(
            min_by("old_quantity", "log_id").alias("opening"),
            count(restock_delta).alias("restocks"),
            F.sum(restock_delta).alias("added"),
        )
        return self.stock.join(restock_totals, "stock_id", "left").select(
            "stock_id",
            "branch_id",
            "sku_id",
            coalesce("opening", "quantity").alias("quantity_before"),
            zeroifnull("restocks").alias("restocks"),
            zeroifnull("added").alias("added"),
            "quantity",
        )

    def restock_entries(self) -> DataFrame:
        """Return the audit log entries caused by order confirmations."""
        return self.log.where(col("cause") == RESTOCK).drop("cause", "order_id", "turn")

    def _current(self, table_name: str) -> DataFrame:
        return (
            self.store[table_name]
            if table_name in self.store
            else self.source[table_name]
        )

    def _updating(self, table_name: str, df: DataFrame) -> dict[str, Change]:
        """Build an upsert for orders or stock. The first one also loads the other source rows."""
        initial_rows = None
        if table_name not in self.store:
            initial_rows = self.orders if table_name == ORDERS_TABLE else self.stock
        return {table_name: Upsert(df, RETAIL[table_name].primary_key, initial_rows)}

    def _unhandled(self, updates: DataFrame) -> DataFrame:
        """Deduplicate updates by `seq` and drop any an earlier run or batch applied or rejected."""
        deduplicated = updates.dropDuplicates(["seq"])
        if PROCESSED_UPDATES_TABLE not in self.store:
            return deduplicated
        return deduplicated.join(
            self._not_before(updates, PROCESSED_UPDATES_TABLE), "seq", "left_anti"
        )

    def _not_before(self, changes: DataFrame, log_table: str) -> DataFrame:
        """Return the entries of `log_table` at or after the lowest `seq` in `changes`."""
        (min_seq,) = changes.agg(F.min("seq")).first()
        return self.store.since(
            log_table, TURN, AFTER_ALL if min_seq is None else min_seq
        )

    def _refuse_overtaken(self, movements: DataFrame, log_table: str) -> None:
        """Raise if a movement is older than an entry in `log_table` for the same stock row."""
        if log_table not in self.store:
            return
        posted = self._not_before(movements, log_table).withColumnRenamed(
            "record_id", "stock_id"
        )
        latest_posted = posted.groupBy("stock_id").agg(F.max(TURN).alias("newest"))
        if (
            late_movement := movements.join(latest_posted, "stock_id")
            .where("seq < newest")
            .first()
        ):
            raise LedgerConflictError(
                f"Update {late_movement.seq} of stock row {late_movement.stock_id} belongs before update "
                f"{late_movement.newest}, which is already posted, and one of them is a count. Replay the "
                "whole feed, with its counts, into a new folder."
            )

    def _journal(
        self, changes: DataFrame, day: Column, old_status: Column, new_status: Column
    ) -> Append:
        """Build an append recording each processed change, its day and any status transition."""
        entries = changes.select(
            "seq",
            "turn",
            lit(self.store.version + 1).alias("version"),
            day.alias("day"),
            "order_id",
            old_status.alias("old_status"),
            when(old_status.isNotNull(), new_status).alias("new_status"),
        )
        return Append(entries, marks=[TURN, DAY])

    def _open_day(self) -> Column:
        """Return the posting date of a manual change, which can't be backdated to a closed day."""
        last_day = date_from_unix_date(
            lit(self.store.highest(PROCESSED_UPDATES_TABLE, DAY))
        )
        return greatest(to_date("changed_at"), last_day)

    def _screen_counts(self, updates: DataFrame) -> DataFrame:
        """Return the stock counts in `updates`, with a rejection `reason` on invalid ones."""
        stock = self.rows_for(STOCK_TABLE, updates.select("stock_id"))
        known_stock_ids = stock.select("stock_id", lit(True).alias("known"))
        reason = when(col("known").isNull(), UNKNOWN_STOCK).when(
            col("new_quantity").isNull(), NO_QUANTITY
        )
        return (
            updates.where(col("order_id").isNull())
            .join(known_stock_ids, "stock_id", "left")
            .withColumn("reason", reason)
            .drop("known")
        )


def turn(seq: Column, manual_version: int = 0) -> Column:
    """Build the key that orders ledger changes by `seq`, then by `manual_version`."""
    return struct(seq.cast("bigint").alias("seq"), lit(manual_version).alias("by_hand"))


def _cast_quantity_to_bigint(stock: DataFrame) -> DataFrame:
    return stock.withColumn("quantity", col("quantity").cast("bigint"))


def _movement_metadata_columns(cause: str) -> list[Column | str]:
    """Return `cause` and the metadata columns that a movement inherits from its update."""
    return [
        lit(cause).alias("cause"),
        "seq",
        "turn",
        "changed_at",
        "arrived_at",
        "actor",
    ]
