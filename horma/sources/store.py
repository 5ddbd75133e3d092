"""A Parquet table store with atomic multi-table commits.

Every write goes to a new subfolder, and a versioned manifest listing the current subfolders is
written last. Readers use the latest manifest, so they never see a partial write, and a job can
read the same table it replaces. Nothing is overwritten or deleted. Only one job may write at a time.

See `layouts` for which subfolders each change writes.
"""

import json
import os
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from horma.operators.pruning import Keys
from horma.operators.updates import merge_summaries, upsert
from horma.runtime import (
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    settle_as_table,
)
from horma.sources.buckets import BucketSpec
from horma.sources.filesystem import Folder
from horma.sources.layouts import (
    TableFiles,
    Keyed,
    Layout,
    Part,
    Plain,
    from_json,
    to_json,
)

MANIFEST_FORMAT = 2

Output = str | os.PathLike | None


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with `rows`."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class ReplaceBucketed:
    """Replace the table's contents with bucketed `rows`. Read it with `TableStore.name_table`."""

    rows: DataFrame
    buckets: BucketSpec


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table, matching columns by name.

    `marks` are integer SQL expressions whose high-water marks are recorded in the manifest.
    """

    rows: DataFrame
    marks: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows`, replacing all rows with the same `key`, and delete the keys in `removed`.

    The key must start with an integer column and contain no nulls. `initial` seeds a new table.
    """

    rows: DataFrame
    key: Sequence[str]
    initial: DataFrame | None = None
    removed: DataFrame | None = None


@dataclass(frozen=True)
class Accumulate:
    """Merge `rows`, one per `key`, into the stored aggregates using `measures` such as `F.sum`."""

    rows: DataFrame
    key: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class Compact:
    """Merge all of the table's deltas and small parts without changing its rows."""


Change = Replace | ReplaceBucketed | Append | Upsert | Accumulate | Compact


class TableStore(Mapping[str, DataFrame]):
    """The tables published in `folder`, keyed by name, as of the latest or a given `version`.

    Uses a scratch folder if `folder` is omitted.
    """

    def __init__(
        self, spark: SparkSession, folder: Output = None, version: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, folder or create_scratch_folder(spark, "output"))
        self._manifests = self.folder / "_manifests"
        self._publishing = threading.Lock()
        self._tables: dict[str, Layout] = {}
        # `version` counts the commits so far; `notes` is metadata that jobs commit with tables.
        self.version: int = self._newest_version() if version is None else version
        self.notes: dict = {}
        if self.version:
            manifest = json.loads(
                self._manifests.read_text(_manifest_name(self.version))
            )
            if manifest.get("format") != MANIFEST_FORMAT:
                raise ValueError(f"{self.folder.path} was written in another format.")
            self._tables = {
                name: from_json(entry) for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].read(self._files(name))

    def lookup(self, name: str, keys: DataFrame | Keys) -> DataFrame:
        """Return the rows matching `keys`, skipping files and pages that cannot contain them."""
        keys = keys if isinstance(keys, Keys) else Keys.of(keys)
        return self._tables[name].lookup(self._files(name), keys)

    def since(self, name: str, mark: str, start: int) -> DataFrame:
        """Return the appended rows whose `mark` is at least `start`, skipping older parts."""
        return self._tables[name].since(self._files(name), mark, start)

    def highest(self, name: str, mark: str) -> int | None:
        """Return an appended table's maximum `mark`, using manifest statistics where available."""
        return (
            self._tables[name].highest(self._files(name), mark)
            if name in self
            else None
        )

    def name_table(self, name: str, catalog_name: str) -> DataFrame:
        """Register a bucketed table in the catalog so Spark SQL can use its bucketing."""
        match self._tables[name]:
            case Plain(schema, [part], BucketSpec() as buckets):
                path = f"{self.folder.path}/{part.path}"
                return buckets.name(self.spark, catalog_name, schema, path)
        raise ValueError(f"{name} is not kept in buckets.")

    def publish(self, changes: Mapping[str, Change], **notes) -> None:
        """Write all changes, then commit them atomically with the `notes` metadata.

        Callable notes are evaluated concurrently with the writes.
        """
        writes = {
            name: partial(self._apply, name, change) for name, change in changes.items()
        }
        deferred_notes = {
            ("note", name): note for name, note in notes.items() if callable(note)
        }
        results = run_concurrently(self.spark, deferred_notes | writes)
        notes |= {name: results.pop((kind, name)) for kind, name in deferred_notes}
        with self._publishing:
            version, tables, notes = (
                self.version + 1,
                self._tables | results,
                self.notes | notes,
            )
            manifest = {
                "format": MANIFEST_FORMAT,
                "version": version,
                "tables": {name: to_json(layout) for name, layout in tables.items()},
                "notes": notes,
            }
            self._manifests.create_text(_manifest_name(version), json.dumps(manifest))
            self.version, self._tables, self.notes = version, tables, notes

    def replace(self, tables: Mapping[str, DataFrame], **notes) -> None:
        """Replace the contents of all given tables in a single commit."""
        self.publish({name: Replace(df) for name, df in tables.items()}, **notes)

    def compact(self) -> None:
        """Compact every table into fewer files. Writes also trigger compaction when needed."""
        self.publish(dict.fromkeys(self, Compact()))

    def _apply(self, name: str, change: Change) -> Layout:
        """Write one change and return the table's new layout."""
        layout = self._tables.get(name)
        files = self._files(name)
        match change, layout:
            case Replace(df, partition_by), _:
                return Plain(
                    df.schema.toNullable(), [Part(files.write(df, partition_by))]
                )
            case ReplaceBucketed(df, buckets), _:
                buckets.write(df, f"{files.root}/{(path := files.new_path())}")
                return Plain(df.schema.toNullable(), [Part(path)], buckets)
            case Append(df, marks), Plain() | None:
                return (layout or Plain(df.schema.toNullable())).appended(
                    files, df, marks
                )
            case Upsert(df, key, _, removed), Keyed() if list(key) == layout.key:
                return layout.changed(files, df, removed)
            case Upsert(df, key, initial, removed), _:
                if (existing_df := self.get(name, initial)) is not None:
                    df = upsert(existing_df, df, key, removed)
                return Keyed(df.schema.toNullable(), list(key)).changed(files, df, None)
            case Accumulate(df, key, _), None:
                return self._apply(name, Upsert(df, key))
            case Accumulate(df, key, measures), _:
                with scratch_scope():
                    df = settle_as_table(df)
                    stored_df = self.lookup(name, df.select(*key))
                    merged_df = merge_summaries(stored_df, df, key, measures)
                    return self._apply(name, Upsert(merged_df, key))
            case Compact(), Plain() | Keyed():
                return layout.compacted(files)
        raise TypeError(
            f"{name} can't take a change of the kind {type(change).__name__}."
        )

    def _files(self, name: str) -> TableFiles:
        return TableFiles(self.spark, self.folder.path, name, self.version + 1)

    def _newest_version(self) -> int:
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        return int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
