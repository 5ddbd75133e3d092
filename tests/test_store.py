import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from horma.operators import pruning
from horma.operators.pruning import Keys
from horma.runtime import (
    CHECKPOINT_SETTING,
    rolling_table,
    create_scratch_folder,
    scratch_scope,
    settle,
    get_shared_folder,
)
from horma.sources import layouts
from horma.sources.filesystem import Folder
from horma.sources.store import Append, Replace, TableStore, Upsert
from tests.support import make_df, count_written_rows, count_scanned_rows, sorted_values

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = TableStore(spark, output)
    store.replace({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(3).where(raise_error("disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        store.replace({"a": spark.range(5), "b": failing_df})
    for reader in (store, TableStore(spark, output)):
        assert (reader.version, reader["a"].count(), reader["b"].count()) == (1, 1, 2)


def test_replacing_table_from_itself_preserves_previous_snapshot(spark, output):
    store = TableStore(spark, output)
    store.replace({"a": spark.range(3)})
    snapshot_df = store["a"]
    store.replace({"a": snapshot_df.where("id > 1")})
    assert (sorted_values(snapshot_df), sorted_values(store["a"])) == ([0, 1, 2], [2])


def test_replace_preserves_unmanaged_files(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "mine.txt").write_text("keep")
    store = TableStore(spark, tmp_path)
    store.replace({"a": spark.range(1)})
    assert sorted_values(store["a"]) == [0]
    assert (tmp_path / "a" / "mine.txt").read_text() == "keep"


def test_appends_match_columns_by_name(spark, output):
    store = TableStore(spark, output)
    store.publish({"t": Append(make_df(spark, KEY_VALUE_SCHEMA, (1, "a")))})
    store.publish({"t": Append(make_df(spark, "value string, key int", ("b", 2)))})
    assert sorted_values(store["t"]) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="columns"):
        store.publish({"t": Append(make_df(spark, "key int", 3))})


def test_upsert_replaces_all_rows_per_key_in_existing_and_new_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(layouts, "RANGE_BITS", 1)
    store = TableStore(spark, output)
    expected = [(1, "a"), (2, "a"), (3, "a")]
    initial_df = make_df(spark, KEY_VALUE_SCHEMA, *expected)
    for rows in (
        [(2, "b")],
        [(1, "c"), (1, "d"), (4, "c")],
        [(1, "e")],
        [(3, "f")],
        [],
    ):
        store.publish(
            {"t": Upsert(make_df(spark, KEY_VALUE_SCHEMA, *rows), ["key"], initial_df)}
        )
        expected = sorted([row for row in expected if row[0] not in dict(rows)] + rows)
        assert sorted_values(TableStore(spark, output)["t"]) == expected


def test_upsert_rejects_null_keys_and_can_empty_a_partition(spark, output, monkeypatch):
    monkeypatch.setattr(layouts, "RANGE_BITS", 1)
    store = TableStore(spark, output)
    store.publish(
        {
            "t": Upsert(
                make_df(spark, KEY_VALUE_SCHEMA, (0, "a"), (1, "b"), (2, "c")), ["key"]
            )
        }
    )
    with pytest.raises(ValueError, match="no key"):
        store.publish(
            {"t": Upsert(make_df(spark, KEY_VALUE_SCHEMA, (None, "d")), ["key"])}
        )
    deleted_keys_df = make_df(spark, "key int", 0, 1, 8)
    store.publish(
        {
            "t": Upsert(
                make_df(spark, KEY_VALUE_SCHEMA), ["key"], removed=deleted_keys_df
            )
        }
    )
    assert sorted_values(store["t"]) == [(2, "c")]
    assert sorted_values(TableStore(spark, output, version=1)["t"], "key") == [0, 1, 2]


def test_random_upserts_and_compaction_match_reference_dict(spark, output, monkeypatch):
    monkeypatch.setattr(layouts, "RANGE_BITS", 7)
    rng, expected = random.Random(2), dict.fromkeys(range(-128, 128), "first")
    store = TableStore(spark, output)
    max_file_count = 0
    store.publish(
        {"t": Upsert(make_df(spark, KEY_VALUE_SCHEMA, *expected.items()), ["key"])}
    )
    for step in range(10):
        keys = rng.sample(range(-30, 30), 24)
        rows, deleted_keys = [(key, str(step)) for key in keys[:14]], keys[12:]
        deleted_keys_df = make_df(spark, "key int", *deleted_keys)
        store.publish(
            {
                "t": Upsert(
                    make_df(spark, KEY_VALUE_SCHEMA, *rows),
                    ["key"],
                    removed=deleted_keys_df,
                )
            }
        )
        expected = {
            key: expected[key] for key in expected.keys() - deleted_keys
        } | dict(rows)
        reader = TableStore(spark, output)
        assert sorted_values(reader["t"]) == sorted(expected.items())
        matched_df = reader.lookup(
            "t", make_df(spark, "key int", None, 5, *range(-20, 40))
        )
        assert sorted_values(matched_df) == sorted(
            row for row in expected.items() if -20 <= row[0] < 40
        )
        max_file_count = max(max_file_count, len(reader["t"].inputFiles()))
    assert 4 < max_file_count <= 2 * (layouts.MERGE_PARTS + 1)
    store.compact()
    assert len(store["t"].inputFiles()) == 2
    assert sorted_values(store["t"]) == sorted(expected.items())


def test_appends_are_compacted_and_incremental_reads_skip_old_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(layouts, "FULL_PART_ROWS", 70)
    store = TableStore(spark, output)
    assert store.highest("t", "id") is None
    for start in range(0, 180, 10):
        store.publish({"t": Append(spark.range(start, start + 10, 1, 1), marks=["id"])})
        assert len(store.since("t", "id", start - 5).inputFiles()) <= 2
    store.publish({"t": Append(spark.range(0), marks=["id"])})
    assert (
        len(store["t"].inputFiles()) <= 5 and count_written_rows(output, "t") <= 3 * 180
    )
    reader = TableStore(spark, output)
    assert (
        sorted_values(reader["t"]) == list(range(180))
        and reader.highest("t", "id") == 179
    )
    assert sorted_values(reader.since("t", "id", 165)) == list(range(165, 180))


def test_sparse_key_lookup_skips_data_between_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_CELLS", 20)
    spark.range(0, 100_000, 1, 100).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    matched_df = Keys.of(
        make_df(spark, "id long", 0, 50_500, 50_500, 99_999, -(2**63), None)
    ).pick(df)
    assert (
        sorted_values(matched_df) == [0, 50_500, 99_999]
        and count_scanned_rows(matched_df) == 3000
    )
    large_key_set = Keys.of(
        spark.range(2**52, 2**62, 2**52).union(spark.range(7, 100_000, 70))
    )
    assert len(large_key_set.spans) <= 20 and sorted_values(large_key_set.pick(df)) == [
        *range(7, 100_000, 70)
    ]
    assert Keys.of(spark.range(0)).pick(df).count() == 0


def test_rolling_table_retains_only_latest_state(spark):
    with scratch_scope():
        write_state = rolling_table()
        first_df = write_state(spark.range(3))
        second_df = write_state(first_df.where("id > 0"))
        files = [Folder(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 2
    assert not files[1].exists()


def test_partition_columns_preserve_position_and_type(spark, output):
    store = TableStore(spark, output)
    store.publish(
        {"t": Replace(make_df(spark, "code string, n int", ("007", 1)), ["code"])}
    )
    assert sorted_values(store["t"]) == [("007", 1)]
    assert list(Path(output).glob("t/*/code=007"))


def test_commit_from_stale_writer_is_rejected(spark, output):
    writer = TableStore(spark, output)
    stale_writer = TableStore(spark, output)
    writer.publish({}, owner="first")
    with pytest.raises(FileExistsError):
        stale_writer.publish({}, owner="second")
    assert TableStore(spark, output).notes == {"owner": "first"}


def test_scratch_folder_uses_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert create_scratch_folder(session, "test").startswith(f"file:{tmp_path}/")


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    path_before = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_path = create_scratch_folder(spark, "test")
    path_after = create_scratch_folder(spark, "test")
    assert [
        Folder(spark, path).exists() for path in (path_before, scoped_path, path_after)
    ] == [True, False, True]


def test_scratch_scope_deletes_intermediate_checkpoints_and_retains_result(spark):
    def list_checkpoints() -> set[str]:
        return set(Folder(spark, spark.sparkContext.getCheckpointDir()).names())

    unscoped_df = settle(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with scratch_scope():
        with scratch_scope() as retain_result:
            result_df = retain_result(
                settle(unscoped_df.where("id > 0")).where("id < 2")
            )
        assert len(list_checkpoints() - initial_checkpoints) == 1 and sorted_values(
            result_df
        ) == [1]
    assert not list_checkpoints() - initial_checkpoints and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
