"""Customer reports on spend, repeat purchases, churn and retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from horma.functions.dates import (
    CLOSING_DATE,
    INACTIVITY_DAYS,
    month_start,
    is_on_or_before,
)
from horma.functions.numbers import MONEY_TOTAL_TYPE, percent, sum_or_zero
from horma.functions.text import fold, full_name
from horma.operators.ordered import group_ordered, total
from horma.operators.rows import literal_rows, union_by_name
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, open_tables

SCORE_LEVELS = 5


def above_average_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return shoppers with above-average spend and their location, highest spend first.

    The average is over every customer id with a recorded total, registered or not.
    """
    db = open_tables(spark, source)
    receipts = db["receipts"].where(col("total").isNotNull())
    spend = facts.group_by_non_null_key(receipts, "customer_id").agg(
        F.sum("total").alias("total_spend")
    )
    totals = spend.agg(
        struct(F.sum("total_spend").alias("spend"), count("*").alias("buyers"))
    ).scalar()
    return (
        # Cross-multiply to keep the comparison exact; the mean itself would be rounded.
        spend.where(col("total_spend") * totals["buyers"] > totals["spend"])
        .join(db["shoppers"], "customer_id")
        .join(db["neighborhoods"], "neighborhood_id")
        .withColumn("customer", full_name())
        .select("customer_id", "customer", "state", "municipality", "total_spend")
        .orderBy(desc("total_spend"))
    )


def repeat_customer_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of all buyers who are registered and have more than one receipt."""
    db = open_tables(spark, source)
    registered = db["shoppers"].select("customer_id", lit(True).alias("registered"))
    return (
        db["receipts"]
        .groupBy("customer_id")
        .agg(count("*").alias("sales"))
        .join(registered, "customer_id", "left")
        .agg(
            count_if(col("registered") & (col("sales") > 1)).alias("repeat_customers"),
            count("*").alias("buyers"),
        )
        .withColumn("repeat_pct", percent(col("repeat_customers"), col("buyers"), 4, 7))
    )


def multi_pair_customer_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of buyers with multiple pairs net of returns, per year and overall."""
    db = open_tables(spark, source)
    net_pairs = (
        db["receipts"]
        .join(facts.units_per(db, "sale_id"), "sale_id", "left")
        .withColumn("year", year("sale_date"))
        .groupingSets([["customer_id", "year"], ["customer_id"]], "customer_id", "year")
        .agg(sum_or_zero("units").alias("pairs"))
        .select(facts.year_label().alias("period"), "pairs")
    )
    # The placeholder isn't counted as a buyer; it keeps the overall row when there are no sales.
    return (
        union_by_name([net_pairs, literal_rows(spark, "period", [facts.ALL])])
        .groupBy("period")
        .agg(
            count("pairs").alias("buyers"),
            count_if(col("pairs") > 1).alias("multi_pair_buyers"),
        )
        .withColumn(
            "multi_pair_pct", percent(col("multi_pair_buyers"), col("buyers"), 4, 7)
        )
    )


def multi_branch_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return shoppers served by multiple branches, with the branch names, most branches first.

    Names are ordered by branch id and deduplicated, keeping the first occurrence.
    """
    db = open_tables(spark, source)
    branches = (
        db["sellers"]
        .groupBy("branch_id")
        .agg(F.min("branch").alias("name"))
        .withColumn("folded", fold("name"))
    )
    deduplicated_branches = F.filter(
        "visited",
        lambda branch, index: array_position("visited.folded", branch["folded"])
        == index + 1,
    )
    return (
        facts.branch_receipts(db)
        .select("customer_id", "branch_id")
        .distinct()
        .join(branches, "branch_id")
        .groupBy("customer_id")
        # At most one entry per branch, however many receipts the customer has.
        .agg(
            sort_array(collect_list(struct("branch_id", "name", "folded"))).alias(
                "visited"
            )
        )
        .where(size("visited") > 1)
        .join(db["shoppers"], "customer_id")
        .select(
            "customer_id",
            full_name().alias("customer"),
            size("visited").cast("bigint").alias("branch_count"),
            array_join(deduplicated_branches["name"], "; ").alias("branch_names"),
        )
        .orderBy(desc("branch_count"))
    )


def churn_risk_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return shoppers whose last purchase is more than `days` days old, longest inactive first."""
    db = open_tables(spark, source)
    return (
        db["receipts"]
        .groupBy("customer_id")
        .agg(F.max("sale_date").alias("last_purchase"))
        .withColumn("days_since", datediff(lit(as_of), "last_purchase"))
        .where(col("days_since") > days)
        .join(db["shoppers"], "customer_id")
        .select(
            "customer_id",
            concat_ws(" ", "first_name", "surname1").alias("customer"),
            "last_purchase",
            "days_since",
        )
        .orderBy(desc("days_since"))
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by percentile rank.

    To avoid sorting customers, the lower bound of each score is computed from a histogram, and
    customers are then compared with those few thresholds. Equal values get equal scores.
    """
    rfm = settle(facts.buying_habits(open_tables(spark, source), as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(_score_thresholds(rfm, metrics).collect()):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return rfm.withColumns(scores)


def _score_thresholds(rfm: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Return the minimum metric value for each score: at most five rows per metric."""
    histogram = (
        rfm.select(*[metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("buyers"))
    )
    ordered = group_ordered(histogram, ["measure"], ["merit"])
    ranked = ordered.with_preceding(worse=total(col("buyers")))
    total_buyers = rfm.agg(count("*")).scalar()
    score = call_function("div", SCORE_LEVELS * col("worse"), total_buyers) + 1
    return (
        ranked.rows.withColumn("score", score.cast("int"))
        .groupBy("measure", "score")
        .agg(F.min("merit"))
    )


def customer_cohort_retention(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute monthly active shoppers, revenue and retention by first-purchase month cohort."""
    db = open_tables(spark, source)
    active_months = (
        db["receipts"]
        .where(is_on_or_before("sale_date", as_of))
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("total").alias("revenue"))
    )
    # From here on, rows per customer and per cohort are bounded by the number of months.
    cohorts = (
        facts.filter_known_shoppers(active_months, db)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active"), F.sum("revenue").alias("revenue"))
        .withColumn("cell", struct("active", "revenue"))
        .groupBy("cohort")
        .agg(map_from_entries(collect_list(struct("month", "cell"))).alias("cells"))
    )
    months = sequence("cohort", lit(as_of.replace(day=1)), expr("INTERVAL 1 MONTH"))
    monthly_stats = transform(months, lambda month: try_element_at("cells", month))
    return (
        cohorts.withColumn("cohort_size", col("cells")[col("cohort")]["active"])
        .select(
            "cohort",
            "cohort_size",
            posexplode(monthly_stats).alias("months_since", "cell"),
        )
        .select(
            "cohort",
            "months_since",
            "cohort_size",
            zeroifnull("cell.active").alias("active"),
            zeroifnull("cell.revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )
