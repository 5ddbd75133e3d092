"""Product demand reports: seasonality, sale recurrence and ABC classification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    datediff,
    desc,
    greatest,
    lag,
    median,
    month,
    when,
    zeroifnull,
)

from horma.functions.dates import (
    CLOSING_DATE,
    HALF_YEAR_DAYS,
    is_newer_than,
    is_on_or_before,
)
from horma.functions.numbers import sum_where
from horma.operators.ordered import group_ordered, total
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, open_tables

SEASON_MONTHS = 3

# A SKU qualifies for a class if better-selling SKUs make up under this percentage of recent units.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def product_seasonality(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return each model's units per calendar month, peak month and peak season share.

    The peak season is the best three consecutive months and may wrap around the year end. Its share
    ranges from 0.25 for a model that sells evenly to 1 for one that sells in a single season.
    """
    sales = facts.monthly_model_units(open_tables(spark, source), as_of)
    month_sums = array(
        *[sum_where(month("month") == n, col("units")) for n in range(1, 13)]
    )
    monthly_units = col("monthly_units")
    season_sums = [
        sum(monthly_units[(start + i) % 12] for i in range(SEASON_MONTHS))
        for start in range(12)
    ]
    return (
        sales.groupBy("model_id")
        .agg(F.sum("units").alias("units"), month_sums.alias("monthly_units"))
        .withColumn(
            "peak_month",
            array_position(monthly_units, array_max(monthly_units)).cast("int"),
        )
        .withColumn("peak_season_share", greatest(*season_sums) / col("units"))
    )


def product_sale_recurrence(
    spark: SparkSession, source: Source, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return each SKU's number of sale days, gap statistics and longest daily streak."""
    sale_days = (
        facts.dated_lines(open_tables(spark, source))
        .where((col("quantity") > 0) & is_on_or_before("sale_date", as_of))
        .select("sku_id", "sale_date")
        .distinct()
    )
    # One row per day keeps the window partition bounded, even for the busiest SKU.
    sku_window = Window.partitionBy("sku_id").orderBy("sale_date")
    streak_start = F.max(when(~col("gap").eqNullSafe(1), col("sale_date"))).over(
        sku_window
    )
    return (
        sale_days.withColumn(
            "gap", datediff("sale_date", lag("sale_date").over(sku_window))
        )
        .withColumn("streak", datediff("sale_date", streak_start) + 1)
        .groupBy("sku_id")
        .agg(
            count("*").alias("sale_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("streak").alias("longest_streak"),
        )
    )


def product_demand_classes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = CLOSING_DATE,
    days: int = HALF_YEAR_DAYS
) -> DataFrame:
    """Classify SKUs as A, B or C by recent units, `extinct` (no recent sales) or `never_sold`."""
    db = open_tables(spark, source)
    recent_units = sum_where(is_newer_than("sale_date", days, as_of), col("quantity"))
    sales = (
        facts.dated_lines(db)
        .where(col("quantity") > 0)
        .groupBy("sku_id")
        .agg(recent_units.alias("units"))
    )
    products = settle(
        db["skus"]
        .join(sales, "sku_id", "left")
        .select(
            "sku_id",
            zeroifnull("units").alias("recent_units"),
            col("units").isNull().alias("never_sold"),
        )
    )
    # Distinct `recent_units` values sum to at most the units sold, so there are fewer than
    # sqrt(2 * units) of them: 1.5 million for a trillion units. This makes the broadcast safe.
    histogram = products.groupBy("recent_units").agg(
        F.sum("recent_units").alias("units")
    )
    ranked = group_ordered(histogram, [], [desc("recent_units")])
    total_units = ranked.rows.agg(F.sum("units")).scalar()
    running_totals = ranked.with_preceding(units_ahead=total(col("units"))).rows
    demand_class = (
        when(col("never_sold"), "never_sold")
        .when(col("recent_units") == 0, "extinct")
        .when(100 * col("units_ahead") < CLASS_A_PCT * total_units, "A")
        .when(100 * col("units_ahead") < CLASS_B_PCT * total_units, "B")
        .otherwise("C")
    )
    return products.join(broadcast(running_totals), "recent_units").select(
        "sku_id", "recent_units", "units_ahead", demand_class.alias("demand_class")
    )
