"""Train, save and evaluate a probabilistic binary classifier."""

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, try_divide

from horma.operators.rows import literal_rows, union_by_name
from horma.runtime import settle
from horma.sources.store import TableStore

# Scores are rounded to this many decimals to bound the number of ROC curve thresholds.
SCORE_DECIMALS = 4


def train(examples: DataFrame, features: Sequence[str], store: TableStore) -> str:
    """Fit a logistic regression of `outcome` on `features`, save it in the store, return its path.

    One low-weight example of each class acts as a prior, so an empty or single-class training set
    still gives probabilities between 0 and 1.
    """
    prior = literal_rows(store.spark, "outcome", [False, True]).withColumns(
        {**dict.fromkeys(features, lit(0.0)), "weight": lit(0.1)}
    )
    weighted = union_by_name(
        [examples.select("outcome", *features, lit(1.0).alias("weight")), prior]
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    labeled = settle(weighted.withColumn("label", col("outcome").cast("double")))
    model_path = (store.folder / "models" / uuid.uuid4().hex).path
    estimator.fit(_assemble_features(labeled, features)).save(model_path)
    return model_path


def score(df: DataFrame, features: Sequence[str], model_path: str) -> DataFrame:
    """Score each row with the saved model, adding the positive-class `probability`."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _assemble_features(df, features)
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def quality(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC and mean squared error of each predictor of `outcome`.

    Predictors are columns with values from 0 to 1. Rows with a null outcome are excluded.
    """
    outcome = col("outcome")
    positives = col("yes")
    negatives = col("no")
    cumulative_window = Window.partitionBy("predictor").orderBy("level")
    return (
        df.where(outcome.isNotNull())
        .unpivot("outcome", list(predictors), "predictor", "score")
        .groupBy("predictor", F.round("score", SCORE_DECIMALS).alias("level"))
        .agg(
            count_if(outcome).cast("double").alias("yes"),
            count_if(~outcome).cast("double").alias("no"),
            F.sum((col("score") - outcome.cast("double")) ** 2).alias("error"),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(cumulative_window) - negatives / 2
        )
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).cast("bigint").alias("rows"),
            try_divide(
                F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
            ).alias("roc_area"),
            (F.sum("error") / F.sum(positives + negatives)).alias("mean_squared_error"),
        )
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )
