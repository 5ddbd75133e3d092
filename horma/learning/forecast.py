"""Forecast each product model's monthly demand for the next quarter.

Each product's history is deseasonalized with chain-wide seasonal indices. A single pooled
regression, fitted on all earlier quarters, combines the product's recent level with its level in
the same season a year earlier, and seasonality is then reapplied. Pooling lets products with too
little data for their own fit use information from the others.
"""

import calendar
from collections import defaultdict
from datetime import date
from statistics import fmean

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from horma.functions.numbers import sum_where
from horma.operators.rows import literal_rows, union_by_name
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, TableStore

QUARTER_END = date(2025, 9, 30)
HORIZON_MONTHS = 3

# Fallback coefficients when there is no history: predict last quarter's mean for both
# established and new products. The order matches the features in `_add_features`.
PRIOR_COEFFICIENTS = (0.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0)


def demand_forecast(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date = QUARTER_END,
) -> DataFrame:
    """Return forecast and actual units per product model for the three months after `cutoff`.

    A `quality` table compares the forecast error with a naive baseline of last quarter's mean.
    """
    monthly_sales = settle(
        facts.monthly_model_units(open_tables(spark, source), date.max)
    )
    forecast = settle(
        forecast_units(monthly_sales, cutoff)
        .join(monthly_sales, ["model_id", "month"], "left")
        .withColumn("actual_units", zeroifnull("units"))
    )
    predictors = ["forecast_units", "last_quarter_mean"]
    metrics = (
        forecast.unpivot("actual_units", predictors, "predictor", "guess")
        .groupBy("predictor")
        .agg(F.sum(F.abs(col("guess") - col("actual_units"))).alias("absolute_error"))
    )
    TableStore(spark, output).replace({"quality": metrics})
    return forecast.select("model_id", "month", "forecast_units", "actual_units")


def forecast_units(monthly_sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict `forecast_units` after `cutoff` from the `units` sold per `model_id` and `month`."""
    if cutoff.day != calendar.monthrange(cutoff.year, cutoff.month)[1]:
        raise ValueError(f"The cutoff must be the last day of a month, not {cutoff}.")
    last_month = lit(cutoff.replace(day=1))
    months_ago = months_between(last_month, "month").cast("int")
    history = monthly_sales.withColumn("ago", months_ago).where("ago >= 0")
    seasonal_index = lit(_compute_seasonal_indices(history))[F.month("month") - 1]

    level_entry = struct("ago", col("units") / seasonal_index)
    examples = (
        history.groupBy("model_id")
        .agg(
            map_from_entries(collect_list(level_entry)).alias("levels"),
            F.max("ago").alias("launched"),
            (sum_where(col("ago") < 3, col("units")) / 3).alias("last_quarter_mean"),
        )
        .withColumn("lag", explode(sequence(lit(0), "launched", lit(HORIZON_MONTHS))))
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_MONTHS))))
    )
    examples = settle(_add_features(examples).drop("levels"))
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    ).fit(
        _vectorize_features(
            union_by_name(
                [
                    examples.where("lag > 0"),
                    _build_prior_examples(monthly_sales.sparkSession),
                ]
            )
        )
    )
    return (
        regression.transform(_vectorize_features(examples.where("lag = 0")))
        .withColumn("month", add_months(last_month, "ahead"))
        .withColumn("forecast_units", greatest("prediction", lit(0.0)) * seasonal_index)
        .select("model_id", "month", "forecast_units", "last_quarter_mean")
    )


def _compute_seasonal_indices(history: DataFrame) -> list[float]:
    """Return chain-wide sales for January to December relative to the mean month; 1 if no data."""
    totals_by_month = defaultdict(list)
    for month, units in sorted(history.groupBy("month").agg(F.sum("units")).collect()):
        totals_by_month[month.month].append(units)
    means = {month: fmean(units) for month, units in totals_by_month.items()}
    return [
        means[n] / fmean(means.values()) if n in means else 1.0 for n in range(1, 13)
    ]


def _add_features(examples: DataFrame) -> DataFrame:
    """Add features as of `lag` months before the cutoff, and the label `ahead` months later."""

    def get_level(months_back: Column | int) -> Column:
        return zeroifnull(try_element_at("levels", col("lag") + months_back))

    horizon = col("ahead")
    age_months = col("launched") - col("lag")
    labeled = examples.withColumns(
        {
            "last": get_level(0),
            "quarter": sum(map(get_level, range(3))) / 3,
            "year": sum(map(get_level, range(12))) / least(age_months + 1, lit(12)),
            "season": (
                get_level(11 - horizon)
                + 2 * get_level(12 - horizon)
                + get_level(13 - horizon)
            )
            / 4,
            "label": get_level(-horizon),
        }
    )
    last_level = col("last")
    base_level = greatest("quarter", "year")
    # A month without sales is normal for a slow mover, but suggests a fast mover was discontinued.
    active_prob = (
        when(last_level > 0, 1.0)
        .when(col("quarter") > 0, exp(-base_level / 4))
        .otherwise(0.0)
    )
    quarter, year, season = (
        active_prob * col(name) for name in ("quarter", "year", "season")
    )
    zero = lit(0.0)
    features = when(
        age_months >= 12, array(last_level, quarter, year, season, zero, zero, zero)
    ).otherwise(array(zero, zero, zero, zero, last_level, quarter, year))
    return labeled.withColumns(
        {"features": features, "weight": 1 / (1 + base_level) ** 2}
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build one pseudo-example per feature to weakly regularize toward `PRIOR_COEFFICIENTS`."""
    indices = range(len(PRIOR_COEFFICIENTS))
    feature_index = col("place")
    return literal_rows(spark, "place", indices).select(
        array(*[(feature_index == i).cast("double") for i in indices]).alias(
            "features"
        ),
        lit(list(PRIOR_COEFFICIENTS))[feature_index].alias("label"),
        lit(1.0).alias("weight"),
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))
