"""Predict customer churn, defined as no purchase in the next 90 days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    lit,
    log1p,
    when,
)

from horma.functions.dates import CLOSING_DATE, INACTIVITY_DAYS
from horma.learning import classifier
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, Tables, open_tables
from horma.sources.store import Output, Replace, TableStore

YEAR_DAYS = 365
FEATURES = [
    "recency",
    "tenure",
    "sales",
    "sales_in_horizon",
    "sales_in_year",
    "silence",
    "missed",
]


def churn_prediction(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date = CLOSING_DATE - timedelta(days=INACTIVITY_DAYS),
    days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the `days` after `cutoff`.

    The model is trained on two earlier cutoffs whose labels were known by `cutoff`: the latest one,
    and the same day a year earlier, which covers the same season. It is saved with a `quality`
    table that compares it with a recency baseline and the best constant prediction.
    """
    lags = {0, days, max(days, YEAR_DAYS)}
    cutoffs = [cutoff - timedelta(days=lag) for lag in sorted(lags)]
    examples = settle(_build_examples(open_tables(spark, source), cutoffs, days))
    is_current = col("cutoff") == lit(cutoff)

    store = TableStore(spark, output)
    model_path = classifier.train(examples.where(~is_current), FEATURES, store)
    scored = classifier.score(examples.where(is_current), FEATURES, model_path)
    churn_rate = examples.where(is_current).agg(avg(col("outcome").cast("int")))
    baselines = {
        "by_recency": 1 - exp(-expm1("recency") / YEAR_DAYS),
        "best_constant": churn_rate.scalar(),
    }
    metrics = classifier.quality(
        scored.withColumns(baselines), ["probability", *baselines]
    )
    store.publish({"quality": Replace(metrics)}, model=model_path)
    return scored.select("customer_id", "probability", col("outcome").alias("churned"))


def _build_examples(db: Tables, cutoffs: list[date], days: int) -> DataFrame:
    """Build point-in-time features and a churn label per cutoff and customer with a sale by then."""
    days_ago = datediff("cutoff", "sale_date")
    past_sale_age = when(days_ago >= 0, days_ago)
    recency = F.min(past_sale_age)
    tenure = F.max(past_sale_age)
    num_sales = count(past_sale_age)
    inactivity_ratio = recency / (tenure + days)
    examples = (
        db["receipts"]
        .withColumn("cutoff", explode(lit(cutoffs)))
        .where(days_ago >= -days)
        .groupBy("customer_id", "cutoff")
        .agg(
            log1p(recency).alias("recency"),
            log1p(tenure).alias("tenure"),
            log1p(num_sales).alias("sales"),
            log1p(count_if(past_sale_age < days)).alias("sales_in_horizon"),
            log1p(count_if(past_sale_age < YEAR_DAYS)).alias("sales_in_year"),
            inactivity_ratio.alias("silence"),
            log1p(num_sales * inactivity_ratio).alias("missed"),
            (count_if(days_ago < 0) == 0).alias("outcome"),
        )
        .where(col("recency").isNotNull())
    )
    return facts.filter_known_shoppers(examples, db)
