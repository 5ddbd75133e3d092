"""Streaming jobs that update sales aggregates as receipts and receipt lines arrive in any order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from horma.functions.dates import INACTIVITY_DAYS, is_on_or_before
from horma.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from horma.operators.rows import union_by_name
from horma.plans.products import MERGED_MEASURES, sales_measures
from horma.runtime import settle_as_table
from horma.sources.retail import RETAIL
from horma.sources.store import Accumulate, Append, Change, TableStore, Upsert
from horma.streaming.runner import (
    DEFAULT_TRIGGER,
    Inbox,
    TriggerConfig,
    start_store_stream,
    read_inbox,
)

DAILY_REVENUE = "branch_daily_revenue"
UNKNOWN_SELLERS = "receipts_of_unknown_sellers"
PRODUCT_STATS = "product_stats"
SEEN_RECEIPTS = "seen_receipts"
PENDING_LINES = "waiting_lines"
CUSTOMER_SESSIONS = "customer_spells"


def start_daily_revenue_stream(
    store: TableStore,
    inbox: Inbox,
    sellers: DataFrame,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Incrementally aggregate sales by branch and day, quarantining receipts of unknown sellers."""
    key_columns = ["branch_id", "sale_date"]
    measures = {
        "sales": F.sum,
        "missing_totals": F.sum,
        "revenue": F.sum,
        "largest_sale": F.max,
    }
    seller_branches = sellers.select("seller_id", "branch_id")

    def build_changes(receipts: DataFrame) -> dict[str, Change]:
        increment = (
            receipts.join(seller_branches, "seller_id")
            .groupBy(*key_columns)
            .agg(
                count("*").alias("sales"),
                count_if(col("total").isNull()).alias("missing_totals"),
                F.sum("total").alias("revenue"),
                F.max("total").alias("largest_sale"),
            )
        )
        return {
            DAILY_REVENUE: Accumulate(increment, key_columns, measures),
            UNKNOWN_SELLERS: Append(
                receipts.join(seller_branches, "seller_id", "left_anti")
            ),
        }

    return start_store_stream(
        read_inbox(store.spark, inbox, "receipts", pace), store, build_changes, pace
    )


def start_product_sales_stream(
    store: TableStore,
    receipt_inbox: Inbox,
    line_inbox: Inbox,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Incrementally update per-SKU statistics from separate receipt and receipt line streams.

    A line is counted once its receipt has arrived. Only unmatched lines are kept as state, whereas
    a stream-stream join without a watermark would have to retain every line indefinitely.
    """

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        receipts = batch.where("is_receipt").select("sale_id", "sale_date")
        new_lines = batch.where(~col("is_receipt")).select(
            *RETAIL["receipt_lines"].columns
        )
        lines = new_lines.withColumn("waited", lit(False))
        sale_dates = receipts
        if SEEN_RECEIPTS in store:
            matched_pending = store.lookup(PENDING_LINES, receipts.select("sale_id"))
            lines = union_by_name(
                [lines, matched_pending.withColumn("waited", lit(True))]
            )
            sale_dates = union_by_name(
                [receipts, store.lookup(SEEN_RECEIPTS, new_lines.select("sale_id"))]
            )
        lines = settle_as_table(lines.join(sale_dates, "sale_id", "left"))
        has_receipt = col("sale_date").isNotNull()
        increment = (
            lines.where(has_receipt)
            .groupBy("sku_id")
            .agg(*sales_measures(), F.sum("subtotal").alias("revenue"))
        )
        return {
            PRODUCT_STATS: Accumulate(
                increment, ["sku_id"], {**MERGED_MEASURES, "revenue": F.sum}
            ),
            SEEN_RECEIPTS: Upsert(receipts, ["sale_id"]),
            PENDING_LINES: Upsert(
                lines.where(~has_receipt).select(new_lines.columns),
                RETAIL["receipt_lines"].primary_key,
                removed=lines.where("waited"),
            ),
        }

    receipts = read_inbox(store.spark, receipt_inbox, "receipts", pace)
    lines = read_inbox(store.spark, line_inbox, "receipt_lines", pace)
    combined_stream = union_by_name(
        [
            receipts.select("sale_id", "sale_date", lit(True).alias("is_receipt")),
            lines.withColumn("is_receipt", lit(False)),
        ]
    )
    return start_store_stream(combined_stream, store, build_changes, pace)


def start_customer_sessions_stream(
    store: TableStore,
    inbox: Inbox,
    as_of: date,
    max_gap_days: int = INACTIVITY_DAYS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Incrementally sessionize each customer's sales, splitting on gaps over `max_gap_days` days.

    A late receipt can merge two sessions. Each day after `as_of` is stored as a separate interval
    until the stream's or a reader's `as_of` reaches it. Read the sessions with `customer_spells`.
    """
    effective_as_of = max(as_of, _get_sessionized_as_of(store))

    def build_changes(receipts: DataFrame) -> dict[str, Change]:
        intervals = (
            receipts.groupBy("customer_id", col("sale_date").alias("first_sale"))
            .agg(count("*").alias("sales"), F.sum("total").alias("spend"))
            .withColumn("last_sale", col("first_sale"))
        )
        if CUSTOMER_SESSIONS in store:
            intervals = union_by_name(
                [
                    intervals,
                    store.lookup(CUSTOMER_SESSIONS, receipts.select("customer_id")),
                ]
            )
        return {
            CUSTOMER_SESSIONS: Upsert(
                _sessionize(intervals, effective_as_of, max_gap_days), ["customer_id"]
            )
        }

    receipts = read_inbox(store.spark, inbox, "receipts", pace).drop("sale_time")
    return start_store_stream(
        receipts, store, build_changes, pace, as_of=effective_as_of.isoformat()
    )


def customer_spells(
    store: TableStore, as_of: date, max_gap_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return customer sessions and their outcomes as of the given date, ignoring later sales."""
    if as_of < _get_sessionized_as_of(store):
        raise ValueError(
            f"The spells already include sales up to {_get_sessionized_as_of(store)}."
        )
    customer_window = Window.partitionBy("customer_id").orderBy("first_sale")
    outcome = (
        when(lead("first_sale").over(customer_window).isNotNull(), "returned")
        .when(datediff(lit(as_of), "last_sale") > max_gap_days, "lapsed")
        .otherwise("active")
    )
    sessions = _sessionize(
        store[CUSTOMER_SESSIONS].where(is_on_or_before("first_sale", as_of)),
        as_of,
        max_gap_days,
    )
    return sessions.withColumn("outcome", outcome)


def _get_sessionized_as_of(store: TableStore) -> date:
    return date.fromisoformat(store.notes.get("as_of", date.min.isoformat()))


def _sessionize(intervals: DataFrame, as_of: date, max_gap_days: int) -> DataFrame:
    """Merge date intervals up to `as_of` into sessions.

    The number of calendar days bounds the size of each customer's window partition.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_sale", "last_sale"
    )
    previous_end = F.max("last_sale").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    allowed_gap = when(is_on_or_before("first_sale", as_of), max_gap_days).otherwise(0)
    return (
        intervals.withColumn(
            "after_gap", datediff("first_sale", previous_end) > allowed_gap
        )
        .withColumn("spell", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("sales").alias("sales"),
            sum_or_zero("spend").cast(MONEY_TOTAL_TYPE).alias("spend"),
        )
        .drop("spell")
    )
