"""Schemas and readers for the retail chain's source tables."""

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from horma.runtime import run_concurrently
from horma.sources.filesystem import Folder
from horma.sources.schema import (
    DATE,
    MONEY,
    QUANTITY,
    SEX,
    SHOE_SIZE,
    STATUS,
    TEXT,
    TIME,
    TIMESTAMP,
    ReferentialAction,
    Field,
    Table,
    Tables,
    build_schema,
)

# The input of a report or job: a folder of `<table>.parquet`, or DataFrames keyed by table name.
Source = str | os.PathLike | Tables

_PERSON = (
    Field("first_name", TEXT),
    Field("surname1", TEXT),
    Field("surname2", TEXT),
    Field("birth_date", DATE),
)

RETAIL = build_schema(
    Table(
        "neighborhoods",
        (
            Field("neighborhood_id"),
            Field("name", TEXT),
            Field("postal_code", TEXT),
            Field("municipality_code", TEXT),
            Field("municipality", TEXT),
            Field("state_code", TEXT),
            Field("state", TEXT),
        ),
        primary_key=("neighborhood_id",),
        unique_key=("municipality_code", "postal_code", "name"),
    ),
    Table(
        "shoppers",
        (
            Field("customer_id"),
            *_PERSON,
            Field("phone", TEXT),
            Field("sex", SEX),
            Field("email", TEXT),
            Field("street", TEXT),
            Field("ext_no", TEXT),
            Field("int_no", TEXT, nullable=True),
            Field(
                "neighborhood_id",
                parent="neighborhoods",
                action=ReferentialAction.RESTRICT,
            ),
        ),
        primary_key=("customer_id",),
        unique_key=("email",),
    ),
    Table(
        "sellers",
        (
            Field("seller_id"),
            *_PERSON,
            Field("salary", MONEY),
            Field("phone", TEXT),
            Field("email", TEXT),
            Field("branch_id"),
            Field("branch", TEXT),
            Field(
                "branch_neighborhood_id",
                parent="neighborhoods",
                action=ReferentialAction.RESTRICT,
            ),
        ),
        primary_key=("seller_id",),
        unique_key=("email",),
    ),
    Table(
        "shoe_models",
        (
            Field("model_id"),
            Field("name", TEXT),
            Field("description", TEXT),
            Field("list_price", MONEY),
            Field("photo", TEXT, nullable=True),
            Field("brand_id"),
            Field("brand", TEXT),
        ),
        primary_key=("model_id",),
        unique_key=("name",),
    ),
    Table(
        "skus",
        (
            Field("sku_id"),
            Field("size_id"),
            Field("size", SHOE_SIZE),
            Field("model_id", parent="shoe_models"),
            Field("color_id"),
            Field("color", TEXT),
        ),
        primary_key=("sku_id",),
    ),
    Table(
        "branch_stock",
        (
            Field("stock_id"),
            Field("branch_id"),
            Field("branch", TEXT),
            Field("sku_id", parent="skus", action=ReferentialAction.RESTRICT),
            Field("quantity", QUANTITY),
        ),
        primary_key=("stock_id",),
        unique_key=("branch_id", "sku_id"),
    ),
    Table(
        "purchase_orders",
        (
            Field("order_id"),
            Field("supplier_id"),
            Field("supplier", TEXT),
            Field("order_date", DATE),
            Field("status", STATUS),
        ),
        primary_key=("order_id",),
    ),
    Table(
        "purchase_lines",
        (
            Field("order_id", parent="purchase_orders"),
            Field("stock_id", parent="branch_stock", action=ReferentialAction.RESTRICT),
            Field("quantity", QUANTITY),
            Field("unit_cost", MONEY),
        ),
        primary_key=("order_id", "stock_id"),
    ),
    Table(
        "receipts",
        (
            Field("sale_id"),
            Field("sale_date", DATE),
            Field("sale_time", TIME),
            Field("total", MONEY, nullable=True),
            Field("customer_id", parent="shoppers", action=ReferentialAction.NO_ACTION),
            Field("seller_id", parent="sellers"),
        ),
        primary_key=("sale_id",),
    ),
    Table(
        "receipt_lines",
        (
            Field("sale_id", parent="receipts"),
            Field("sku_id", parent="skus", action=ReferentialAction.RESTRICT),
            Field("quantity", QUANTITY),
            Field("subtotal", MONEY),
        ),
        primary_key=("sale_id", "sku_id"),
    ),
)

# Staging data that has been received but not yet applied to the retail tables.
INCOMING = build_schema(
    Table(
        "row_updates",
        (
            Field("seq"),
            Field("order_id", nullable=True),
            Field("new_status", TEXT, nullable=True),
            Field("stock_id", nullable=True),
            Field("new_quantity", QUANTITY, nullable=True),
            Field("changed_at", TIMESTAMP),
            Field("arrived_at", TIMESTAMP),
            Field("actor", TEXT, nullable=True),
        ),
        primary_key=("seq",),
    ),
    Table(
        "landing_files",
        (Field("file_name", TEXT), Field("content", TEXT)),
        primary_key=("file_name",),
    ),
)

DECLARED_TABLES = {**RETAIL, **INCOMING}

# Jobs that sum quantities or amounts publish them in these wider types.
_WIDENED_TYPES = {QUANTITY: "bigint", MONEY: "decimal(20,2)"}


class ParquetTables(Mapping[str, DataFrame]):
    """A folder of `<table>.parquet`, read with the declared schemas.

    A table's files are listed on first access only, so later readers all see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"{self._folder.path} holds no table {name}")
            reader = self._spark.read.schema(DECLARED_TABLES[name].ddl)
            self._opened[name] = reader.parquet(self.place_of(name).path)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in DECLARED_TABLES and self._folder.holds(f"{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (name for name in DECLARED_TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def as_written(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files instead of the declared one."""
        return self._spark.read.parquet(self.place_of(name).path)

    def place_of(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Mapping) else ParquetTables(spark, source)


def find_schema_errors(
    spark: SparkSession, tables: Tables, names: Iterable[str]
) -> list[str]:
    """Validate the named tables, reporting missing tables, missing columns and type mismatches."""
    results = run_concurrently(
        spark, {name: partial(_find_table_errors, tables, name) for name in names}
    )
    return [error for errors in results.values() for error in errors]


def fingerprint(tables: Tables, names: Iterable[str]) -> str:
    """Return a short hash of the tables' file state. In-memory tables give a new hash each call."""
    digest = hashlib.sha256()
    for name in names:
        files = sorted(tables[name].inputFiles())
        if isinstance(tables, ParquetTables):
            state = tables.place_of(name).modified_at
        else:
            state = tables[name].semanticHash() if files else uuid.uuid4()
        digest.update(repr((name, files, state)).encode())
    return digest.hexdigest()[:12]


def _find_table_errors(tables: Tables, name: str) -> list[str]:
    try:
        df = (
            tables.as_written(name)
            if isinstance(tables, ParquetTables)
            else tables[name]
        )
    except (AnalysisException, KeyError):
        return [f"{name}: table is missing or unreadable"]
    dtypes = dict(df.dtypes)
    return [
        f"{name}.{field.name}: expected {field.domain.sql_type}, found {dtypes.get(field.name)}"
        for field in DECLARED_TABLES[name].fields
        if dtypes.get(field.name, "")
        not in (field.domain.sql_type, _WIDENED_TYPES.get(field.domain))
    ]
