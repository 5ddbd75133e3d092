"""Parquet storage layouts for `TableStore` tables, keeping write cost proportional to the change.

A layout is a list of immutable folders, called parts. Changing a table writes new parts and
returns a new layout, which the store then publishes.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, rank, shiftright
from pyspark.sql.types import StructType

from horma.operators.pruning import Keys
from horma.operators.rows import union_by_name
from horma.sources.buckets import BucketSpec

# A key range covers about a million consecutive ids. Ids beyond 32 bits wrap to lower ranges.
RANGE_BITS = 20
MAX_RANGES = 4096

# A range is compacted once its delta row count reaches this fraction of its base row count.
COMPACTION_RATIO = 0.5

# Small parts are merged once this many are eligible. Full-size parts are left as they are.
MERGE_PARTS = 4
FULL_PART_ROWS = 4_000_000

_RANGE = "key_range"
_VERSION = "_version"
_REMOVED = "_removed"


class Part(NamedTuple):
    """A Parquet folder with its row count (`rows`), if known, and high-water marks (`highest`)."""

    path: str
    rows: int | None = None
    highest: Mapping[str, int | None] = {}


@dataclass(frozen=True)
class TableFiles:
    """Reads and writes one table's parts. New parts belong to the given store `version`."""

    spark: SparkSession
    root: str
    table: str
    version: int

    def new_path(self) -> str:
        return f"{self.table}/v{self.version}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        path = self.new_path()
        df.write.parquet(f"{self.root}/{path}", partitionBy=list(partition_by) or None)
        return path

    def read(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        paths = [f"{self.root}/{part.path}" for part in parts]
        # Select in schema order, since Spark would otherwise put partition columns last.
        columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
        return self.spark.read.schema(schema).parquet(*paths).select(columns)


@dataclass(frozen=True)
class Plain:
    """Layout for a table that is overwritten or appended to."""

    schema: StructType
    parts: Sequence[Part] = ()
    buckets: BucketSpec | None = None

    def read(self, files: TableFiles) -> DataFrame:
        return files.read(self.schema, self.parts)

    def lookup(self, files: TableFiles, keys: Keys) -> DataFrame:
        return keys.pick(self.read(files))

    def since(self, files: TableFiles, mark: str, start: int) -> DataFrame:
        def may_match(part: Part) -> bool:
            max_value = part.highest.get(mark, start)
            return max_value is not None and max_value >= start

        return files.read(self.schema, [*filter(may_match, self.parts)]).where(
            expr(mark) >= start
        )

    def highest(self, files: TableFiles, mark: str) -> int | None:
        max_values = [part.highest.get(mark) for part in self.parts]
        if parts_to_scan := [part for part in self.parts if mark not in part.highest]:
            max_values += (
                files.read(self.schema, parts_to_scan)
                .selectExpr(f"max({mark})")
                .first()
            )
        return max((value for value in max_values if value is not None), default=None)

    def appended(
        self, files: TableFiles, df: DataFrame, marks: Sequence[str]
    ) -> "Plain":
        parts = [
            *self.parts,
            *self._measured(files, _conform_to_schema(df, self.schema), marks),
        ]
        return Plain(self.schema, parts)._merged(
            files, parts[_find_merge_start(parts) :]
        )

    def compacted(self, files: TableFiles) -> "Plain":
        return self._merged(files, [part for part in self.parts if _is_small(part)])

    def _merged(self, files: TableFiles, to_merge: Sequence[Part]) -> "Plain":
        if len(to_merge) < 2:
            return self
        marks = list(to_merge[-1].highest)
        df = files.read(self.schema, to_merge).hint("rebalance")
        df = df.sortWithinPartitions(*map(expr, marks)) if marks else df
        retained_parts = [part for part in self.parts if part not in to_merge]
        return Plain(self.schema, [*retained_parts, *self._measured(files, df, marks)])

    def _measured(
        self, files: TableFiles, df: DataFrame, marks: Sequence[str]
    ) -> list[Part]:
        """Write `df` as one part and collect its statistics. Return no parts if it is empty."""
        path = files.write(df)
        agg_exprs = ["count(*)", *(f"max({mark})" for mark in marks)]
        count, *max_values = (
            files.read(self.schema, [Part(path)]).selectExpr(*agg_exprs).first()
        )
        return [Part(path, count, dict(zip(marks, max_values)))] if count else []


@dataclass(frozen=True)
class Keyed:
    """Merge-on-read layout for upserts, range-partitioned on the first `key` column, an integer.

    Each range has a base followed by deltas. A delta holds the rows upserted by one or more
    versions, and a tombstone for each deleted key. Reads return the latest version of each key.
    """

    schema: StructType
    key: Sequence[str]
    range_bits: int = field(default_factory=lambda: RANGE_BITS)
    ranges: Mapping[int, Sequence[Part]] = field(default_factory=dict)

    def read(self, files: TableFiles) -> DataFrame:
        return self._current(files, list(self.ranges.values()))

    def lookup(self, files: TableFiles, keys: Keys) -> DataFrame:
        """Return the latest rows for `keys`, shuffling only matching rows, never a whole base."""
        range_ids = {
            block % MAX_RANGES
            for low, high in keys.spans
            for block in range(low >> self.range_bits, (high >> self.range_bits) + 1)[
                :MAX_RANGES
            ]
        }
        parts = [
            part
            for range_id in sorted(range_ids)
            for part in self.ranges.get(range_id, ())
        ]
        versions_df = keys.pick(self._versions(files, parts))
        has_deltas = len(parts) > len(range_ids & self.ranges.keys())
        return self._present(self._newest(versions_df) if has_deltas else versions_df)

    def changed(
        self, files: TableFiles, df: DataFrame, removed: DataFrame | None
    ) -> "Keyed":
        delta_df = _conform_to_schema(df, self.schema)
        if removed is not None:
            tombstones_df = removed.to(
                StructType([self.schema[name] for name in self.key])
            )
            delta_df = union_by_name(
                [delta_df, tombstones_df.withColumn(_REMOVED, lit(True))]
            )
        new_parts = self._write(
            files, delta_df.withColumn(_VERSION, lit(files.version))
        )
        updated_ranges = {
            n: [*self.ranges.get(n, ()), part] for n, part in new_parts.items()
        }

        def find_range_merge_start(base: Part, *deltas: Part) -> int:
            needs_compaction = (
                sum(delta.rows for delta in deltas) >= COMPACTION_RATIO * base.rows
            )
            return 0 if needs_compaction else 1 + _find_merge_start(deltas)

        starts = {
            n: find_range_merge_start(*parts) for n, parts in updated_ranges.items()
        }
        return replace(self, ranges={**self.ranges, **updated_ranges})._merged(
            files, starts
        )

    def compacted(self, files: TableFiles) -> "Keyed":
        return self._merged(files, dict.fromkeys(self.ranges, 0))

    def _merged(self, files: TableFiles, starts: Mapping[int, int]) -> "Keyed":
        """Merge each range's parts from its index in `starts` onward. Index 0 writes a new base."""
        starts = {n: i for n, i in starts.items() if i + 1 < len(self.ranges[n])}
        if not starts:
            return self
        df = self._current(files, [self.ranges[n] for n in starts if not starts[n]])
        if deltas := [
            part for n, i in starts.items() if i for part in self.ranges[n][i:]
        ]:
            df = union_by_name([df, self._newest(self._versions(files, deltas))])
        ranges = {n: [*parts[: starts.get(n)]] for n, parts in self.ranges.items()}
        for range_id, part in self._write(files, df).items():
            ranges[range_id].append(part)
        return replace(self, ranges={n: parts for n, parts in ranges.items() if parts})

    def _current(
        self, files: TableFiles, ranges: Sequence[Sequence[Part]]
    ) -> DataFrame:
        df = self._versions(files, [base for base, *deltas in ranges if not deltas])
        if bases := [base for base, *deltas in ranges if deltas]:
            delta_df = self._versions(
                files, [delta for _, *deltas in ranges for delta in deltas]
            )
            unchanged_df = self._versions(files, bases).join(
                delta_df, list(self.key), "left_anti"
            )
            df = union_by_name([df, unchanged_df, self._newest(delta_df)])
        return self._present(df)

    def _versions(self, files: TableFiles, parts: Sequence[Part]) -> DataFrame:
        """Read rows with their version and tombstone flag, both null in a compacted base."""
        schema = (
            StructType([*self.schema]).add(_VERSION, "integer").add(_REMOVED, "boolean")
        )
        return files.read(schema, parts)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        )
        return (
            versions_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )

    def _present(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.where(col(_REMOVED).isNull()).select(*self.schema.names)

    def _write(self, files: TableFiles, df: DataFrame) -> dict[int, Part]:
        """Write one part per non-empty range, sorted by key so lookups can skip Parquet pages."""
        block = shiftright(col(self.key[0]).cast("long"), self.range_bits)
        ranged_df = df.withColumn(_RANGE, pmod(block, lit(MAX_RANGES))).hint(
            "rebalance", _RANGE
        )
        path = files.write(ranged_df.sortWithinPartitions(_RANGE, *self.key), [_RANGE])
        counts = dict(
            files.read(ranged_df.schema, [Part(path)]).groupBy(_RANGE).count().collect()
        )
        if None in counts:
            raise ValueError(
                f"{files.table}: {counts[None]} rows have no {self.key[0]}"
            )
        return {n: Part(f"{path}/{_RANGE}={n}", count) for n, count in counts.items()}


type Layout = Plain | Keyed


def to_json(layout: Layout) -> dict:
    return {**vars(layout), "schema": layout.schema.jsonValue()}


def from_json(entry: dict) -> Layout:
    schema = StructType.fromJson(entry["schema"])
    if "key" in entry:
        ranges = {
            int(n): [*map(Part._make, parts)] for n, parts in entry["ranges"].items()
        }
        return Keyed(schema, entry["key"], entry["range_bits"], ranges)
    buckets = entry["buckets"] and BucketSpec(*entry["buckets"])
    return Plain(schema, [*map(Part._make, entry["parts"])], buckets)


def _find_merge_start(parts: Sequence[Part]) -> int:
    """Return the index from which to merge trailing small parts, or `len(parts)` for no merge.

    The merge starts at the first one with no more rows than all later parts combined, so part sizes
    decrease geometrically. Part count and write amplification therefore grow only logarithmically
    with the row count, and stop growing once a part reaches full size.
    """
    start, later_row_count = len(parts), 0
    for index, part in reversed([*enumerate(parts)]):
        if not _is_small(part):
            break
        if part.rows <= later_row_count and len(parts) - index >= MERGE_PARTS:
            start = index
        later_row_count += part.rows
    return start


def _is_small(part: Part) -> bool:
    return part.rows is not None and part.rows < FULL_PART_ROWS


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`. Raise if the column names differ."""
    if set(df.columns) != set(schema.names):
        raise ValueError(f"Expected the columns {schema.names}, got {df.columns}")
    return df.to(schema)
