"""Helpers for building small test tables and comparing queries with their reference SQL."""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from horma import runtime
from horma.definitions import get_definition
from horma.sources.filesystem import Folder
from horma.sources.retail import DECLARED_TABLES
from horma.sources.schema import Field
from horma.streaming.runner import CHECKPOINT

# Spark configuration that makes small tables shuffle and partition like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}
_DEFAULT_VALUES = {
    "id": 1,
    "quantity": 1,
    "money": "1",
    "size": "5",
    "date": "2025-12-01",
    "time": "12:00:00",
    "timestamp": "2026-01-01 00:00:00",
    "sex": "F",
    "status": "Pendiente",
    "text": "x",
}
_PARSERS = {
    "money": lambda value: Decimal(str(value)),
    "size": lambda value: Decimal(str(value)),
    "date": lambda value: date.fromisoformat(str(value)),
    "timestamp": lambda value: datetime.fromisoformat(str(value)),
}


def make_rows(columns: str, *rows) -> list[dict]:
    """Build rows for `write_tables` from column names and one tuple or scalar per row."""
    names = columns.split()
    return [
        dict(zip(names, row if len(names) > 1 else [row], strict=True)) for row in rows
    ]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all declared tables. Omitted tables are empty and omitted columns get defaults."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(DECLARED_TABLES)
    for name in DECLARED_TABLES:
        _write(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_to_inbox(inbox: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file of a table's rows to a stream's input directory."""
    inbox.mkdir(exist_ok=True)
    temp_file = inbox / ".draft"
    _write(temp_file, table, rows)
    temp_file.rename(inbox / f"{uuid.uuid4().hex}.parquet")


def make_df(spark: SparkSession, ddl: str, *rows) -> DataFrame:
    """Build a DataFrame from a DDL schema and one tuple or scalar per row."""
    schema = StructType.fromDDL(ddl)
    records = make_rows(" ".join(schema.names), *rows)
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def values(rows: DataFrame, columns: str | None = None) -> list:
    """Collect rows in order as tuples or scalars, converting decimals and dates to strings."""
    selected_df = rows.select(*columns.split()) if columns else rows
    records = [
        tuple(str(cell) if isinstance(cell, (Decimal, date)) else cell for cell in row)
        for row in selected_df.collect()
    ]
    return [row[0] for row in records] if len(selected_df.columns) == 1 else records


def sorted_values(rows: DataFrame, columns: str | None = None) -> list:
    return sorted(values(rows, columns), key=_nulls_first)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DECLARED_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(result: DataFrame, name: str, folder: str) -> None:
    """Assert that the result has the same schema and rows as the reference SQL query `name`."""
    assert_results_equal(result, run_sql(folder, get_definition(name)))


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values()) for row in table.to_pylist()), key=_non_float_sort_key
        )
        for table in (result.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} should be {right}"


def executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame) -> None:
    plan = executed_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def count_scanned_rows(rows: DataFrame) -> int:
    """Count the rows output by Parquet scans when `rows` was collected."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(rows._jdf.queryExecution().executedPlan())


def count_written_rows(output: str, table: str) -> int:
    """Count the rows written to a store table across all versions."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(output, table).rglob("*.parquet")
    )


@contextmanager
def before_storing(look: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `look` on each DataFrame before it is written or checkpointed."""
    write = DataFrameWriter.parquet
    checkpoint = runtime.temporary_checkpoint

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        look(writer._df)
        write(writer, *args, **kwargs)

    def inspect_and_checkpoint(rows: DataFrame) -> tuple:
        look(rows)
        return checkpoint(rows)

    with (
        mock.patch.object(DataFrameWriter, "parquet", inspect_and_write),
        mock.patch.object(runtime, "temporary_checkpoint", inspect_and_checkpoint),
    ):
        yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(version: int) -> Iterator[None]:
    """Interrupt any job after it writes this version's files but before it commits them."""
    create_text = Folder.create_text

    def create_or_interrupt(folder: Folder, name: str, text: str) -> None:
        if json.loads(text)["version"] == version:
            raise InterruptedError
        create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_or_interrupt):
        yield


def delete_last_commit(output: str) -> None:
    """Delete a stream's last checkpoint commit to simulate a crash after publishing a batch."""
    commits_dir = Path(output, CHECKPOINT, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _write(path: Path, table: str, rows: list[dict]) -> None:
    columns = {
        field.name: pa.array(
            [_get_field_value(field, row) for row in rows],
            _ARROW_TYPES[field.domain.sql_type],
        )
        for field in DECLARED_TABLES[table].fields
    }
    pq.write_table(pa.table(columns), path)


def _get_field_value(field: Field, row: dict):
    value = row.get(
        field.name, None if field.nullable else _DEFAULT_VALUES[field.domain.kind]
    )
    parse = _PARSERS.get(field.domain.kind)
    return parse(value) if parse and value is not None else value


def _nulls_first(row) -> list:
    return [
        (cell is not None, cell) for cell in (row if isinstance(row, tuple) else [row])
    ]


def _non_float_sort_key(row: tuple) -> str:
    return repr([cell for cell in row if not isinstance(cell, float)])


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
