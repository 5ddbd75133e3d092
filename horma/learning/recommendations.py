"""Recommend product models to each customer.

Customers are assigned to a few preference clusters by fitting a multinomial mixture to the models
they bought. Each cluster ranks the whole catalog by forecast demand times its affinity for a model.
A customer gets their cluster's top-ranked models that they don't own. There is no customer-model
cross join or per-customer self-join, so the cost is linear in the number of purchases.

During fitting, purchases stay partitioned by customer block and are not reshuffled. Each iteration
sends every block the affinities of its models and gets back one row of counts per model.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nvl2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from horma.functions.dates import month_start, is_on_or_before
from horma.learning.forecast import QUARTER_END, forecast_units
from horma.operators.ordered import group_ordered
from horma.plans import facts
from horma.runtime import run_concurrently, setting, settle, settle_as_table
from horma.sources.retail import Source, open_tables

CLUSTER_COLUMNS = [f"taste_{n}" for n in range(8)]

# Fitting stops when the relative gain in cluster-model mutual information falls below this.
TOLERANCE = 0.1

# This many top-ranked models per cluster are enough candidates for nearly every customer.
HEAD_SIZE = 50

# Smooth each cluster with this many pseudo-purchases, distributed by overall popularity.
PRIOR_PURCHASES = 200

# Use one customer block per core, or more if a block would exceed this many purchases.
PURCHASES_PER_BLOCK = 8_000_000


def model_recommendations(
    spark: SparkSession, source: Source, *, cutoff: date = QUARTER_END, top: int = 10
) -> DataFrame:
    """Return the top models for each customer among those only others had bought by `cutoff`."""
    db = open_tables(spark, source)
    receipts = facts.filter_known_shoppers(
        db["receipts"].where(is_on_or_before("sale_date", cutoff)), db
    )
    purchases = settle(
        db["receipt_lines"]
        .where(col("quantity") > 0)
        .join(receipts, "sale_id")
        .join(facts.sku_models(db), "sku_id")
        .select(
            "customer_id",
            "model_id",
            month_start("sale_date").alias("month"),
            "quantity",
        )
    )
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        purchases.count() // PURCHASES_PER_BLOCK + 1,
    )
    owned = _partition_owned_models(purchases, num_blocks)
    results = run_concurrently(
        spark,
        {
            "tastes": lambda: _fit_preference_clusters(owned, num_blocks),
            "demand": lambda: _forecast_model_demand(purchases, cutoff),
        },
    )
    memberships, affinities = results["tastes"]

    scored = (
        affinities.join(results["demand"], "model_id")
        .select(
            "model_id",
            "demand",
            posexplode(array(*CLUSTER_COLUMNS)).alias("taste", "liking"),
        )
        .select("taste", "model_id", (col("demand") * exp("liking")).alias("score"))
    )
    rankings = (
        group_ordered(scored, ["taste"], [desc("score"), "model_id"])
        .with_rank("place")
        .rows
    )
    weights = array(*CLUSTER_COLUMNS)
    cluster = (
        (array_position(weights, array_max(weights)) - 1).cast("int").alias("taste")
    )
    return get_top_unowned_models(
        memberships.select("customer_id", cluster, "owns"), settle(rankings), owned, top
    )


def get_top_unowned_models(
    customers: DataFrame, rankings: DataFrame, owned: DataFrame, top: int
) -> DataFrame:
    """Return each customer's `top` unowned models from the ranking of their cluster (`taste`).

    These always lie within the first `owns + top` ranks. The head of each ranking is broadcast. The
    remaining ranks are searched in batches, and only for customers with too few unowned models in
    the head.
    """
    max_rank = col("owns") + top
    batch_start = col("first")
    batch_ranks = explode(
        sequence(batch_start, least(batch_start + HEAD_SIZE - 1, max_rank))
    )
    heads = rankings.where(col("place") <= HEAD_SIZE)
    ranked_ids = sort_array(collect_list(struct("place", "model_id")))["model_id"]
    owned_in_heads = (
        owned.join(broadcast(heads), "model_id", "left_semi")
        .groupBy("customer_id")
        .agg(collect_set("model_id").alias("has"))
    )
    unowned = nvl2("has", array_except("head", "has"), col("head"))
    selected = settle(
        customers.join(owned_in_heads, "customer_id", "left")
        .join(broadcast(heads.groupBy("taste").agg(ranked_ids.alias("head"))), "taste")
        .select(
            "customer_id",
            "taste",
            "owns",
            F.slice(unowned, 1, max(top, 0)).alias("picks"),
        )
    )
    head_recommendations = (
        selected.select(
            "customer_id", "taste", posexplode("picks").alias("ahead", "model_id")
        )
        .join(broadcast(heads), ["taste", "model_id"])
        .select(
            "customer_id", (col("ahead") + 1).alias("position"), "model_id", "score"
        )
    )

    selected_counts = selected.withColumn("ahead", size("picks")).drop("picks")
    incomplete = settle_as_table(
        selected_counts.where((col("ahead") < top) & (max_rank > HEAD_SIZE))
    )
    batch_starts = explode(sequence(lit(HEAD_SIZE + 1), max_rank, lit(HEAD_SIZE)))
    row_number = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    tail_recommendations = (
        incomplete.withColumn("first", batch_starts)
        .withColumn("place", batch_ranks)
        .join(rankings, ["taste", "place"])
        .join(
            owned.join(incomplete, "customer_id", "left_semi"),
            ["customer_id", "model_id"],
            "left_anti",
        )
        .withColumn("number", row_number)
        .where(col("number") <= top)
        .select("customer_id", expr("ahead + number AS position"), "model_id", "score")
    )
    return head_recommendations.union(
        tail_recommendations.where(col("position") <= top)
    )


def _forecast_model_demand(purchases: DataFrame, cutoff: date) -> DataFrame:
    monthly_sales = purchases.groupBy("model_id", "month").agg(
        F.sum("quantity").alias("units")
    )
    forecast = forecast_units(settle(monthly_sales), cutoff)
    return forecast.groupBy("model_id").agg(F.sum("forecast_units").alias("demand"))


def _partition_owned_models(purchases: DataFrame, num_blocks: int) -> DataFrame:
    """Partition distinct customer-model pairs by `block` so later joins needn't shuffle them."""
    owned = purchases.select("customer_id", "model_id").distinct()
    block = pmod(xxhash64("customer_id"), lit(num_blocks)).cast("int")
    # Disable AQE: Spark loses the partitioning of rows materialized from an adaptive plan.
    with setting(purchases.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return settle(
            owned.withColumn("block", block).repartitionById(num_blocks, "block")
        )


def _fit_preference_clusters(
    owned: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Fit memberships and affinities by expectation-maximization from a hash-based assignment."""
    initial_cluster = pmod(F.hash("customer_id"), lit(len(CLUSTER_COLUMNS)))
    initial_weights = {
        name: (initial_cluster == i).cast("double")
        for i, name in enumerate(CLUSTER_COLUMNS)
    }
    weighted = owned.withColumns(initial_weights)
    block_models = settle(owned.select("block", "model_id").distinct())
    prev_mutual_info = 0.0
    while True:
        affinities, mutual_info = _compute_affinities(weighted)
        block_affinities = block_models.join(affinities, "model_id").repartitionById(
            num_blocks, "block"
        )
        memberships = _compute_memberships(owned, block_affinities)
        if mutual_info <= prev_mutual_info * (1 + TOLERANCE) + 1e-9:
            return settle(memberships), affinities
        weighted = owned.join(
            memberships.hint("shuffle_hash"), ["block", "customer_id"]
        )
        prev_mutual_info = mutual_info


def _compute_affinities(weighted: DataFrame) -> tuple[DataFrame, float]:
    """Compute each model's log lift in each cluster, relative to its overall popularity.

    Also returns the model-cluster mutual information, whose upper bound depends on the number of clusters.
    """
    counts = settle(
        weighted.groupBy("model_id").agg(
            *[F.sum(name).alias(name) for name in CLUSTER_COLUMNS]
        )
    )
    num_buyers = sum(map(col, CLUSTER_COLUMNS))
    neg_entropy = sum(
        zeroifnull(col(name) * log(col(name) / num_buyers)) for name in CLUSTER_COLUMNS
    )
    neg_conditional_entropy, *totals = counts.agg(
        *[zeroifnull(F.sum(x)) for x in [neg_entropy, *CLUSTER_COLUMNS]]
    ).first()
    num_purchases = sum(totals) or 1.0
    neg_marginal_entropy = sum(
        total * math.log(total / num_purchases) for total in totals if total
    )
    popularity = num_buyers / num_purchases
    affinities = {
        name: log(
            (col(name) / popularity + PRIOR_PURCHASES) / (total + PRIOR_PURCHASES)
        )
        for name, total in zip(CLUSTER_COLUMNS, totals)
    }
    return (
        counts.withColumns(affinities),
        (neg_conditional_entropy - neg_marginal_entropy) / num_purchases,
    )


def _compute_memberships(owned: DataFrame, affinities: DataFrame) -> DataFrame:
    """Compute each customer's owned model count and cluster membership probabilities."""
    log_likelihoods = (
        owned.join(affinities.hint("shuffle_hash"), ["block", "model_id"])
        .groupBy("block", "customer_id")
        .agg(
            count("*").alias("owns"),
            *[F.sum(name).alias(name) for name in CLUSTER_COLUMNS],
        )
    )
    likelihoods = log_likelihoods.withColumns(
        {name: exp(col(name) - greatest(*CLUSTER_COLUMNS)) for name in CLUSTER_COLUMNS}
    )
    normalizer = sum(map(col, CLUSTER_COLUMNS))
    return likelihoods.withColumns(
        {name: col(name) / normalizer for name in CLUSTER_COLUMNS}
    )
