"""Geographic distribution of customers and branch coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, desc, lit, when

from horma.functions.numbers import percent, format_percent, rounded_ratio, sum_where
from horma.sources.retail import Source, Tables, open_tables

# The chain's home state code and the municipality codes of its first two branches.
HOME_STATE = "09"
FIRST_BRANCH_AREAS = ("09010", "09017")

ADDRESS_VIEW = "customer_addresses"


def customers_by_municipality(
    spark: SparkSession,
    source: Source,
    *,
    state: str = HOME_STATE,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return each municipality's customer count and its ratio to the total for `state`.

    The report keeps its legacy format: `share` is a fraction with a percent sign (25% appears as
    `0.25%`) and is sorted as a string, and municipalities in other states are included.
    Use `branch_area_coverage` for true percentages.
    """
    customers = col("customers")
    municipalities = (
        _neighborhood_customers(open_tables(spark, source))
        .where(~col("municipality_code").isin(list(exclude)))
        .groupBy("municipality_code")
        .agg(
            F.min("municipality").alias("municipality"),
            F.sum(customers).alias("customers"),
            sum_where(col("state_code") == state, customers).alias("in_state"),
        )
    )
    state_customers = municipalities.agg(F.sum("in_state")).scalar()
    return (
        municipalities.where(customers.isNotNull())
        .withColumn(
            "share", format_percent(rounded_ratio(customers, state_customers, 2))
        )
        .drop("in_state")
        .orderBy(desc("share"))
    )


def customers_outside_branch_areas(
    spark: SparkSession,
    source: Source,
    *,
    state: str = HOME_STATE,
    exclude: Sequence[str] = FIRST_BRANCH_AREAS,
) -> DataFrame:
    """Run `customers_by_municipality`, excluding the first branches' municipalities by default."""
    return customers_by_municipality(spark, source, state=state, exclude=exclude)


def branch_area_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each municipality's share of its state's total and unserved customers.

    A customer is unserved if their municipality has no branch.
    """
    tables = open_tables(spark, source)
    branch_locations = tables["sellers"].select(
        col("branch_neighborhood_id").alias("neighborhood_id")
    )
    served_municipalities = (
        tables["neighborhoods"]
        .join(branch_locations.distinct(), "neighborhood_id", "left_semi")
        .select("municipality_code", lit(True).alias("served"))
        .distinct()
    )
    customers = col("customers")
    unserved = when(col("served").isNull(), customers)
    state_window = Window.partitionBy("state_code")
    return (
        _neighborhood_customers(tables)
        .where(customers.isNotNull())
        .groupBy("state_code", "municipality_code")
        .agg(F.sum(customers).alias("customers"))
        .join(served_municipalities, "municipality_code", "left")
        .select(
            "state_code",
            "municipality_code",
            "customers",
            col("served").isNotNull().alias("has_branch"),
            percent(customers, F.sum(customers).over(state_window), 2, 5).alias(
                "state_pct"
            ),
            percent(unserved, F.sum(unserved).over(state_window), 2, 5).alias(
                "unserved_pct"
            ),
        )
    )


def register_address_lookup(spark: SparkSession, source: Source) -> None:
    """Register the SQL function `customer_address(id)`; it returns null without a full address."""
    tables = open_tables(spark, source)
    interior_number = when(col("int_no") != "", concat(lit("Int."), "int_no"))
    address = concat_ws(
        ", ",
        concat_ws(" ", "street", "ext_no", interior_number),
        "name",
        concat(lit("CP "), "postal_code"),
        "municipality",
        "state",
    )
    customer_locations = tables["shoppers"].join(
        tables["neighborhoods"], "neighborhood_id"
    )
    customer_locations.select(
        "customer_id", address.alias("address")
    ).createOrReplaceTempView(ADDRESS_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION customer_address(wanted BIGINT) RETURNS STRING
        RETURN SELECT max(address) FROM {ADDRESS_VIEW} WHERE customer_id = wanted
        """)


def customer_address(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shipping address for each customer id in shoppers or receipts; null if unknown."""
    tables = open_tables(spark, source)
    register_address_lookup(spark, tables)
    customer_ids = (
        tables["shoppers"]
        .select("customer_id")
        .union(tables["receipts"].select("customer_id"))
    )
    return customer_ids.distinct().join(
        spark.table(ADDRESS_VIEW), "customer_id", "left"
    )


def _neighborhood_customers(tables: Tables) -> DataFrame:
    """Return every neighborhood with its `customers` count, null if it has none."""
    counts = (
        tables["shoppers"].groupBy("neighborhood_id").agg(count("*").alias("customers"))
    )
    return tables["neighborhoods"].join(counts, "neighborhood_id", "left")
