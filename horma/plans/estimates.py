"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark.

Only the sketches are shuffled, so each report costs one scan regardless of data volume or skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    year,
)

from horma.functions.numbers import rounded_ratio
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, open_tables

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2**15 hashes per buyer sketch: 256 KB, with a standard error of 0.55% of the union size.
THETA_BITS = 15

# Number of groups in which per-task frequency sketches are combined before the final merge.
MERGE_GROUPS = 256


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the sale total per branch and year, without interpolation."""
    cents = (col("total") * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        facts.branch_receipts(open_tables(spark, source))
        .where(col("total").isNotNull())
        .groupBy("branch_id", year("sale_date").alias("year"))
        .agg(
            count("*").alias("sales"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("amounts"),
        )
        .select("*", explode("amounts").alias("percentile", "cents"))
        .withColumn("amount", rounded_ratio(col("cents"), lit(100), 2, 10))
        .select("branch_id", "year", "percentile", "sales", "amount")
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Return SKUs that account for at least `share` of all sale lines, with estimated line counts.

    The error is below `share / 4` of all lines regardless of row order, so there are no false
    negatives and no SKU below `share / 2` is reported.
    """
    max_tracked = round(12 / share)
    top_k = round(2 / share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        open_tables(spark, source)["receipt_lines"]
        .withColumn("merge_group", spark_partition_id().bitwiseAND(MERGE_GROUPS - 1))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(sku_id, {max_tracked})").alias("sketch"),
            count("*").alias("lines"),
        )
        # Group by a constant: Spark's sketch merge fails on empty partitions, and only a global
        # aggregate would run it on them.
        .groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("leaders"), F.sum("lines").alias("all_lines"))
        .select(inline("leaders").alias("sku_id", "line_estimate"), "all_lines")
        .where(col("line_estimate") >= 0.75 * share * col("all_lines"))
    )


def approx_branch_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of branches.

    Receipts are first aggregated to one Theta sketch per branch, which keeps the self-join small.
    """
    sketches = settle(
        facts.branch_receipts(open_tables(spark, source))
        .groupBy("branch_id")
        .agg(theta_sketch_agg("customer_id", THETA_BITS).alias("buyers"))
    )
    higher_branch_ids = F.filter(
        "branches", lambda branch_id: branch_id > col("branch_a")
    )
    union_size = theta_sketch_estimate(theta_union("at_a", "at_b", THETA_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("at_a", "at_b"))
    return (
        sketches.toDF("branch_a", "at_a")
        .withColumn("branches", sketches.agg(collect_list("branch_id")).scalar())
        .select("branch_a", "at_a", explode(higher_branch_ids).alias("branch_b"))
        .join(sketches.toDF("branch_b", "at_b"), "branch_b")
        .select(
            "branch_a",
            "branch_b",
            union_size.alias("either_buyers"),
            least(intersection_size, union_size).alias("shared_buyers"),
        )
    )
