"""Inspect and validate a SQL dump before restoring it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline_outer, lit

from horma.operators.cascade import REQUEST, trace_deletes
from horma.operators.rows import union_by_name
from horma.plans.customers import above_average_customers
from horma.sources.dump import (
    ORIGIN_COLUMNS,
    validate_tuples,
    parse_insert_tuples,
    load_tables,
)
from horma.sources.dump_files import read_dump
from horma.sources.dump_schema import DUMP
from horma.sources.dump_views import to_retail_tables
from horma.sources.retail import Source, open_tables
from horma.sources.text_files import read_landing_lines, unpack_landing_files


def ingest_dump_tuples(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the landed dump into string tuples with their origin, plus a row per malformed line."""
    lines = read_dump(spark, unpack_landing_files(open_tables(spark, source), "dump"))
    tuples = (
        parse_insert_tuples(lines)
        .where("broken_line IS NULL OR tuple_no = 0")
        .drop("broken_line")
    )
    return tuples.withColumn("tuple_no", col("tuple_no").cast("int"))


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invalid value in the landed dump, with the column rule it violates."""
    validated = validate_tuples(
        parse_insert_tuples(read_landing_lines(open_tables(spark, source), "dump"))
    )
    return (
        validated.select(*ORIGIN_COLUMNS, "table_name", inline_outer("faults"))
        .where(col("rule").isNotNull())
        .select(*ORIGIN_COLUMNS, "column_name", "table_name", "rule", "value")
    )


def delete_address_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the deleted and blocking rows for a cascading delete of each address in the dump."""
    tables = load_tables(read_landing_lines(open_tables(spark, source), "dump"))
    requests = tables["direcciones"].withColumn(REQUEST, col("id_direccion"))
    trace = trace_deletes(DUMP, tables, "direcciones", requests)
    removed = [
        df.select(REQUEST, lit(name).alias("from"))
        for name, df in trace.removed.items()
    ]
    blockers = [df.select(REQUEST) for df in trace.blockers.values()]
    affected_flags = [
        F.max(col("from").eqNullSafe(name).cast("int")) for name in trace.removed
    ]
    return (
        union_by_name([*removed, *blockers])
        .groupBy(col(REQUEST).alias("address_id"))
        .agg(
            count("from").alias("rows_deleted"),
            sum(affected_flags).alias("tables_touched"),
            count_if(col("from").isNull()).alias("blockers"),
        )
        .withColumn("allowed", col("blockers") == 0)
    )


def dump_above_average_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Run `above_average_customers` on the tables restored from the landed dump."""
    restored = load_tables(read_landing_lines(open_tables(spark, source), "dump"))
    return above_average_customers(spark, to_retail_tables(restored))
