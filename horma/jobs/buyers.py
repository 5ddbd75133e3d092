"""Approximate distinct buyers by branch and period from stored HLL sketches instead of receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    year,
)

from horma.plans import facts
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, TableStore

SKETCHES_TABLE = "buyer_sketches"

# 2**14 registers per sketch: at most 16 KB, and a standard error of 0.8%.
HLL_BITS = 14


def approx_distinct_buyers(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish HLL sketches of buyers per branch and month, and estimate all rollups from them."""
    sketches_df = (
        facts.branch_receipts(open_tables(spark, source))
        .withColumns({"year": year("sale_date"), "month": month("sale_date")})
        .groupBy("branch_id", "year", "month")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        )
    )
    store = TableStore(spark, output)
    store.replace({SKETCHES_TABLE: sketches_df})
    return estimate_buyers(store[SKETCHES_TABLE])


def estimate_buyers(sketches_df: DataFrame) -> DataFrame:
    """Roll up sketches into sales counts and estimated buyers at every branch and period level."""
    return (
        facts.group_by_branch_and_period(sketches_df)
        .agg(
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select(*facts.branch_and_period_labels(), "sales", "buyers")
    )
