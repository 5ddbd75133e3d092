"""Monotonic auto-increment counters for a restored database.

Counters are stored in the `TableStore` metadata (`notes`), so they are committed with the tables.
Each holds the next ID to assign and exceeds every ID its table has ever held, even after deletes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, last, lit, nullif, regexp_extract

from horma.operators.rows import union_by_name
from horma.sources.dump import INSERT
from horma.sources.dump_schema import DUMP
from horma.sources.schema import ID, Tables
from horma.sources.store import TableStore

# Tables whose primary key is a single ID column.
AUTO_INCREMENT_TABLES = [
    name
    for name, table in DUMP.items()
    if [table.field(column).domain for column in table.primary_key] == [ID]
]

_CREATE_TABLE_PATTERN = r"(?i)\ACREATE TABLE (?:IF NOT EXISTS )?`?(\w+)"
_AUTO_INCREMENT_PATTERN = (
    r"(?i)\A(?:CREATE TABLE .*|\s*)\)[^()']*\bAUTO_INCREMENT\s*=\s*(\d+)"
)

type Counters = Mapping[str, int]


def next_ids(tables: Tables) -> Counters:
    """Return the stored counters, falling back to max ID + 1 for tables without one."""
    stored = tables.notes.get("next_ids", {}) if isinstance(tables, TableStore) else {}
    unseeded = [
        name for name in AUTO_INCREMENT_TABLES if name in tables and name not in stored
    ]
    return {**seed_counters({name: tables[name] for name in unseeded}), **stored}


def seed_counters(tables: Tables, lines_df: DataFrame | None = None) -> Counters:
    """Compute each table's next ID: max ID + 1, or the dump's AUTO_INCREMENT value if higher."""
    names = [name for name in AUTO_INCREMENT_TABLES if name in tables]
    if not names:
        return {}
    id_dfs = [
        tables[name].selectExpr(f"'{name}'", f"{DUMP[name].id_column} + 1")
        for name in names
    ]
    source_dfs = (
        [*id_dfs, _parse_auto_increments(lines_df)] if lines_df is not None else id_dfs
    )
    candidates_df = union_by_name(
        df.toDF("table_name", "next_id") for df in source_dfs
    ).dropna()
    next_id_by_table = dict(
        candidates_df.groupBy("table_name").max("next_id").collect()
    )
    return {name: max(next_id_by_table.get(name, 1), 1) for name in names}


def max_counters(*counter_maps: Counters) -> Counters:
    names = {name for counters in counter_maps for name in counters}
    return {
        name: max(counters.get(name, 1) for counters in counter_maps)
        for name in sorted(names)
    }


def _parse_auto_increments(lines_df: DataFrame) -> DataFrame:
    """Extract each AUTO_INCREMENT table option with the name from the preceding CREATE TABLE."""

    def extract_or_null(pattern: str) -> Column:
        return nullif(regexp_extract("line", pattern, 1), lit(""))

    window = Window.partitionBy("file_name").orderBy("line_no")
    return (
        lines_df.where(~col("line").startswith(INSERT))
        .withColumns(
            {
                "created": extract_or_null(_CREATE_TABLE_PATTERN),
                "value": extract_or_null(_AUTO_INCREMENT_PATTERN),
            }
        )
        .dropna("all", subset=["created", "value"])
        .select(
            last("created", ignorenulls=True).over(window),
            col("value").try_cast("bigint"),
        )
    )
