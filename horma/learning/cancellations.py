"""Predict the probability that a purchase order is cancelled."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from horma.functions.enums import CANCELLED, RECEIVED, status_is
from horma.learning import classifier
from horma.runtime import settle
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, Replace, TableStore

FEATURES = ["supplier_odds", "lines", "value"]

NUM_FOLDS = 5

# Smooth each supplier's cancellation rate with this many pseudo-orders at the overall rate.
PRIOR_ORDERS = 3


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    since: date = date(2025, 7, 1)
) -> DataFrame:
    """Return the cancellation probability and any known outcome of each order from `since` on.

    The model is trained on earlier orders that were received or cancelled. Its main feature is a
    target encoding of the supplier, computed out-of-fold for training orders. The model is saved
    with a `quality` table that compares it with the overall and per-supplier rate baselines.
    """
    db = open_tables(spark, source)
    is_train = col("order_date") < lit(since)
    outcome = when(status_is(CANCELLED, RECEIVED), status_is(CANCELLED))
    # Orders to be scored are in no training fold, so their supplier statistics use all folds.
    fold = when(is_train, pmod(F.hash("order_id"), lit(NUM_FOLDS))).otherwise(NUM_FOLDS)
    orders = db["purchase_orders"].withColumns({"outcome": outcome, "fold": fold})
    orders = orders.where(~is_train | col("outcome").isNotNull())

    supplier_stats = settle(_compute_out_of_fold_supplier_stats(orders.where(is_train)))
    oof_counts = col("records")[col("fold")]
    closed = zeroifnull(oof_counts["closed"])
    cancelled = zeroifnull(oof_counts["cancelled"])
    (overall_rate,) = (
        supplier_stats.withColumn("fold", lit(NUM_FOLDS))
        .agg((zeroifnull(F.sum(cancelled)) + 1) / (zeroifnull(F.sum(closed)) + 2))
        .first()
    )
    smoothed_rate = (cancelled + PRIOR_ORDERS * overall_rate) / (closed + PRIOR_ORDERS)
    order_sizes = (
        db["purchase_lines"]
        .groupBy("order_id")
        .agg(
            log1p(count("*")).alias("lines"),
            log1p(F.abs(F.sum(col("quantity") * col("unit_cost")))).alias("value"),
        )
    )
    examples = settle(
        orders.join(supplier_stats, "supplier_id", "left")
        .withColumn("supplier_odds", log(smoothed_rate / (1 - smoothed_rate)))
        .withColumn(
            "supplier_rate", coalesce(try_divide(cancelled, closed), lit(overall_rate))
        )
        .withColumn("overall_rate", lit(overall_rate))
        .join(order_sizes, "order_id", "left")
        .fillna(0.0, ["lines", "value"])
    )

    store = TableStore(spark, output)
    model_path = classifier.train(examples.where(is_train), FEATURES, store)
    scored = classifier.score(examples.where(~is_train), FEATURES, model_path)
    metrics = classifier.quality(
        scored, ["probability", "supplier_rate", "overall_rate"]
    )
    store.publish({"quality": Replace(metrics)}, model=model_path)
    return scored.select("order_id", "probability", col("outcome").alias("cancelled"))


def _compute_out_of_fold_supplier_stats(closed_orders: DataFrame) -> DataFrame:
    """Count closed and cancelled orders per supplier, excluding each fold in turn, then overall."""

    def count_out_of_fold(fold: int) -> Column:
        is_out_of_fold = col("fold") != fold
        return struct(
            count_if(is_out_of_fold).alias("closed"),
            count_if(is_out_of_fold & col("outcome")).alias("cancelled"),
        )

    oof_counts = array(*map(count_out_of_fold, range(NUM_FOLDS + 1)))
    return closed_orders.groupBy("supplier_id").agg(oof_counts.alias("records"))
