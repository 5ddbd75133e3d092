"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from horma.functions.dates import CLOSING_DATE
from horma.plans import facts
from horma.runtime import run_concurrently, settle
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, TableStore

RFM_FEATURES = ["recency_days", "frequency", "spend"]


def customer_segments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = CLOSING_DATE,
    segments: int = 5,
    starts: int = 4,
) -> DataFrame:
    """Assign each buyer to a segment using k-means on standardized, log-scaled RFM features.

    K-means is sensitive to initialization, so the best of `starts` fits is used. Each segment's
    size and centroid are written to the `segments` table.
    """
    rfm = settle(facts.buying_habits(open_tables(spark, source), as_of))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    approx_distinct, *moments = rfm.agg(
        approx_count_distinct(array(*log_features)),
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features],
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    points = rfm.withColumn("point", array(*scaled_features))
    distinct_points = (
        points.select("point").distinct().take(segments + 1)
        if approx_distinct <= 2 * segments
        else None
    )
    if distinct_points is not None and len(distinct_points) <= segments:
        # Give each distinct point its own segment; k-means fails if it can't find enough centroids.
        sorted_points = lit(sorted(row["point"] for row in distinct_points)).cast(
            "array<array<double>>"
        )
        position = array_position(sorted_points, col("point")).cast("int")
        assigned = points.withColumn("segment", position - 1)
    else:
        points = points.withColumn("features", array_to_vector("point"))
        assigned = _fit_best_kmeans(points, segments, starts).transform(points)

    centroid = [
        avg(value).alias(f"{name}_center")
        for name, value in zip(RFM_FEATURES, scaled_features)
    ]
    segment_stats = assigned.groupBy("segment").agg(
        count("*").alias("customers"), *centroid
    )
    TableStore(spark, output).replace({"segments": segment_stats})
    return assigned.select("customer_id", *RFM_FEATURES, "segment")


def _fit_best_kmeans(points: DataFrame, segments: int, starts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        params = {"seed": seed, "initSteps": segments, "maxIter": 100, "tol": 0.01}
        return KMeans(k=segments, predictionCol="segment", **params).fit(points)

    def count_empty_clusters(model: KMeansModel) -> int:
        return segments - sum(size > 0 for size in model.summary.clusterSizes)

    fit_tasks = {str(seed): partial(fit, seed) for seed in range(starts)}
    models = run_concurrently(points.sparkSession, fit_tasks).values()
    return min(
        models,
        key=lambda model: (count_empty_clusters(model), model.summary.trainingCost),
    )
