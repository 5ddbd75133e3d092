"""Load census files into typed tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from horma.operators.rows import union_by_name
from horma.runtime import settle
from horma.sources.census import (
    COLUMNS,
    unpivot_by_sex,
    parse_census,
    population_by_age,
)
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output, Replace, TableStore
from horma.sources.text_files import (
    read_landing_lines,
    read_lines,
    unpack_landing_files,
)


def load_census(
    spark: SparkSession, folder: str | os.PathLike, output: Output = None
) -> DataFrame:
    """Load a folder of census files into `census_counts`, routing invalid lines to `quarantine`.

    Returns the union of both tables, with one row per data line.
    """
    parsed_df = settle(parse_census(read_lines(spark, folder)))
    is_valid = col("bad_line").isNull()
    store = TableStore(spark, output)
    store.publish(
        {
            "census_counts": Replace(
                parsed_df.where(is_valid).drop("file_name", "bad_line")
            ),
            "quarantine": Replace(parsed_df.where(~is_valid).drop(*COLUMNS)),
        }
    )
    return union_by_name(
        [store["census_counts"], store["quarantine"].drop("file_name")]
    )


def ingest_census_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest the census landing files by column position, quarantining invalid lines."""
    return load_census(
        spark, unpack_landing_files(open_tables(spark, source), "census"), output
    )


def census_harmonize(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish all censuses as a single `population` table by area, year, actual age and sex."""
    parsed_df = parse_census(read_landing_lines(open_tables(spark, source), "census"))
    store = TableStore(spark, output)
    store.publish(
        {
            "population": Replace(
                unpivot_by_sex(population_by_age(parsed_df)), partition_by=["year"]
            )
        }
    )
    return store["population"]
