"""Parsing of census files (`<area><year>.csv`): a header, then age label, males and females."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    instr,
    left,
    length,
    min_by,
    split,
    substr,
    substring,
    trim,
    when,
)

# Columns are mapped by position. Headers vary between files, so they are ignored.
COLUMNS = {"age_label": "int", "males": "bigint", "females": "bigint"}

# Age label offsets (label minus actual age) by census year, and the open-ended top age bracket.
LABEL_SHIFTS = {2020: 1}
TOP_AGE = 100

_FILE_NAME_PATTERN = r"(?s)\A[^/]*/.+[0-9]{4}\.csv\z"
_VALID_LINE_PATTERN = r"\A" + ",".join([r" *[0-9]{1,9} *"] * len(COLUMNS)) + r"\z"


def parse_census(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into a row, taking `area` and `year` from the file name.

    A line that isn't three non-negative integers, such as a totals row, gets null values and keeps
    its raw text in `bad_line`.
    """
    basename = substr("file_name", instr("file_name", "/") + 1)
    suffix_len = len("yyyy.csv")
    line = col("line")
    cells = when(line.rlike(_VALID_LINE_PATTERN), split(line, ","))
    typed_columns = [
        get("cells", index).cast(sql_type).alias(name)
        for index, (name, sql_type) in enumerate(COLUMNS.items())
    ]
    return (
        lines_df.where(col("file_name").rlike(_FILE_NAME_PATTERN))
        .where((col("line_no") > 1) & (trim(line) != ""))
        .withColumn("cells", cells)
        .select(
            "file_name",
            left(basename, length(basename) - suffix_len).alias("area"),
            substring(basename, -suffix_len, 4).try_cast("int").alias("year"),
            "line_no",
            *typed_columns,
            when(col("cells").isNull(), line).alias("bad_line"),
        )
    )


def population_by_age(census_df: DataFrame) -> DataFrame:
    """Return `males` and `females` by area, year and offset-corrected `age`.

    Duplicate ages within a file are resolved by keeping the first line.
    """
    offset = sum(
        (col("year") == year).cast("int") * n for year, n in LABEL_SHIFTS.items()
    )
    return (
        census_df.withColumn("age", col("age_label") - offset)
        .where(col("age").between(0, TOP_AGE))
        .groupBy("area", "year", "age")
        .agg(*[min_by(sex, "line_no").alias(sex) for sex in ("males", "females")])
    )


def unpivot_by_sex(df: DataFrame) -> DataFrame:
    """Unpivot the `males` and `females` columns into rows of `sex` and `population`."""
    id_columns = [name for name in df.columns if name not in ("males", "females")]
    renamed_df = df.withColumnsRenamed({"males": "M", "females": "F"})
    return renamed_df.unpivot(id_columns, ["M", "F"], "sex", "population")
