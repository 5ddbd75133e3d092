"""Integrity checks for the retail tables. Each returns its violations, or no rows if it passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from horma.operators.constraints import (
    find_foreign_key_violations,
    find_unique_key_violations,
)
from horma.plans import facts
from horma.sources.retail import RETAIL, Source, open_tables


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows that violate a unique key, with their duplicate group's lowest id and size."""
    violations = find_unique_key_violations(RETAIL, open_tables(spark, source))
    return violations.select("table_name", "row_id", "first_id", "group_size")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign key values missing from the parent table, with their orphan row counts."""
    return find_foreign_key_violations(RETAIL, open_tables(spark, source)).select(
        "table_name",
        "column_name",
        col("value").alias("missing_id"),
        col("rows").alias("orphan_rows"),
    )


def reconcile_sale_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales with no receipt, lines or total, or whose total differs from the line total."""
    tables = open_tables(spark, source)
    receipts = tables["receipts"].select(
        "sale_id", "total", lit(True).alias("has_receipt")
    )
    receipt_total = col("total")
    line_total = col("line_total")
    problem = (
        when(col("has_receipt").isNull(), "no_receipt")
        .when(line_total.isNull(), "no_lines")
        .when(receipt_total.isNull(), "null_total")
        .when(receipt_total != line_total, "mismatch")
    )
    return (
        receipts.join(facts.line_totals(tables), "sale_id", "full")
        .select(
            "sale_id",
            problem.alias("problem"),
            "total",
            zeroifnull("line_count").alias("line_count"),
            "line_total",
            (receipt_total - line_total).alias("difference"),
        )
        .where(col("problem").isNotNull())
    )
