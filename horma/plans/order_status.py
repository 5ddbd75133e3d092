"""Validation and replay of status updates against stored purchase orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from horma.functions.enums import CONFIRMED, PENDING, order_status
from horma.operators.ordered import highest, group_ordered, last_non_null, total
from horma.operators.rows import union_by_name
from horma.runtime import settle
from horma.sources.retail import INCOMING

# Sort keys for replaying updates in event order or arrival order.
EVENT_ORDER = ("seq",)
ARRIVAL_ORDER = ("arrived_at", "seq")

# Rejection reasons for status updates.
UNKNOWN_ORDER = "unknown_order"
UNLISTED_STATUS = "unlisted_status"
STALE = "stale"


def with_last_seq(orders: DataFrame) -> DataFrame:
    """Add a null `last_seq` column if missing. It tracks the `seq` of the last applied update."""
    if "last_seq" in orders.columns:
        return orders
    return orders.withColumn("last_seq", lit(None).cast("bigint"))


def validate_status_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the status updates in deduplicated `updates`, with a `reason` on invalid rows.

    Adds the new `status` and the order's `stored_status`, both normalized to canonical values,
    along with the order's raw status (`stored_spelling`) and `last_seq`.
    """
    stored_orders = with_last_seq(orders).select(
        "order_id",
        order_status().alias("stored_status"),
        col("status").alias("stored_spelling"),
        "last_seq",
        lit(True).alias("known"),
    )
    reason = when(col("known").isNull(), UNKNOWN_ORDER).when(
        col("status").isNull(), UNLISTED_STATUS
    )
    return (
        updates.where(col("order_id").isNotNull())
        .join(stored_orders, "order_id", "left")
        .withColumn("status", order_status("new_status"))
        .withColumn("reason", reason)
        .drop("known")
    )


def is_accepted() -> Column:
    return col("reason").isNull()


def get_rejected_updates(validated_updates: DataFrame) -> DataFrame:
    """Return rejected updates with their original columns and rejection `reason`."""
    return validated_updates.where(~is_accepted()).select(
        *INCOMING["row_updates"].columns, "reason"
    )


def replay_updates(validated_updates: DataFrame, order: Sequence[str]) -> DataFrame:
    """Replay each order's updates, flagging pending-to-confirmed transitions in `confirms`.

    An update that follows a valid one with an equal or higher `seq` is rejected as stale.
    """
    updates = group_ordered(validated_updates, ["order_id"], order)
    max_seq = col("last_seq")
    if order != EVENT_ORDER:
        updates = updates.with_preceding(
            newest=highest(when(is_accepted(), col("seq")))
        )
        max_seq = greatest(max_seq, "newest")
    reason = coalesce("reason", when(col("seq") <= max_seq, STALE))
    updates = updates.with_preceding(
        previous=last_non_null(when(reason.isNull(), col("status")))
    )
    was_pending = coalesce("previous", "stored_status").eqNullSafe(PENDING)
    is_confirmation = reason.isNull() & was_pending & (col("status") == CONFIRMED)
    return updates.rows.withColumns({"reason": reason, "confirms": is_confirmation})


def status_periods(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each order from deduplicated `updates`.

    Each status change closes the previous version, and every order has one open version.
    """
    valid_updates = validate_status_updates(updates, orders).where(is_accepted())
    valid_updates = valid_updates.select(
        "order_id", "seq", "status", "stored_status", "changed_at"
    )
    status = col("status")
    changes = settle(
        group_ordered(valid_updates, ["order_id"], EVENT_ORDER)
        .with_preceding(previous=last_non_null(status))
        .where(~status.eqNullSafe(coalesce("previous", "stored_status")))
        .with_preceding(
            version=total(lit(1)),
            ended=last_non_null(status),
            since=last_non_null(col("changed_at")),
        )
        .rows
    )
    closed_versions = changes.select(
        "order_id",
        "version",
        col("ended").alias("listed"),
        col("since").alias("valid_from"),
        col("changed_at").alias("valid_to"),
    )
    open_versions = changes.groupBy("order_id").agg(
        count("*").alias("version"),
        max_by("status", "seq").alias("listed"),
        max_by("changed_at", "seq").alias("valid_from"),
    )
    stored_orders = orders.select("order_id", "status")
    versions = union_by_name(
        [
            stored_orders.join(closed_versions, "order_id"),
            stored_orders.join(open_versions, "order_id", "left"),
        ]
    )
    return versions.select(
        "order_id",
        zeroifnull("version").cast("int").alias("version"),
        coalesce("listed", "status").alias("status"),
        "valid_from",
        "valid_to",
        (col("valid_to") - col("valid_from")).cast("bigint").alias("duration_seconds"),
    )
