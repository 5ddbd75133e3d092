"""Tests for batch and streaming updates to orders, stock and the audit log."""

from datetime import datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from horma.jobs import restock
from horma.jobs.ledger import (
    PROCESSED_UPDATES_TABLE,
    AUDIT_LOG_TABLE,
    ORDERS_TABLE,
    REJECTED_UPDATES_TABLE,
    STOCK_TABLE,
    LedgerConflictError,
    StockLedger,
)
from horma.sources import layouts
from horma.sources.store import TableStore
from horma.streaming.stock import start_status_updates_stream
from tests.support import (
    before_storing,
    write_to_inbox,
    delete_last_commit,
    make_df,
    make_rows,
    count_written_rows,
    count_scanned_rows,
    sorted_values,
    stopping_at,
    values,
)

LOG_COLUMNS = "log_id cause old_quantity new_quantity"


@pytest.fixture
def shop(tables):
    """Source factory: one stock row (2 units at branch 7) and pending orders for 3 and 5 more."""

    def make_source(updates=()):
        return tables(
            branch_stock=make_rows("stock_id branch_id quantity", (1, 7, 2)),
            purchase_orders=make_rows("order_id", 1, 2),
            purchase_lines=make_rows(
                "order_id stock_id quantity", (1, 1, 3), (2, 1, 5), (2, 99, 4)
            ),
            row_updates=list(updates),
        )

    return make_source


def statuses(*updates):
    return make_rows("seq order_id new_status", *updates)


def test_confirm_orders_logs_running_balance_and_is_idempotent(spark, shop, output):
    source = shop()
    confirmed_at = datetime(2026, 1, 2, 3, 4)
    first_df = restock.confirm_pending_orders(
        spark, source, output, order_id=2, at=confirmed_at, actor="ana"
    )
    assert values(first_df, "order_id status on_hand_before on_hand_after") == [
        (2, "Confirmado", 2, 7)
    ]
    second_df = restock.confirm_pending_orders(spark, source, output)
    assert values(second_df, "order_id ordered on_hand_before on_hand_after") == [
        (1, 3, 7, 10)
    ]
    assert values(restock.confirm_pending_orders(spark, source, output)) == []

    ledger = StockLedger(spark, source, output)
    assert values(ledger.stock, "quantity") == [10]
    assert sorted_values(ledger.log, LOG_COLUMNS) == [
        (1, "restock", 2, 7),
        (2, "restock", 7, 10),
    ]
    assert values(ledger.log.where("log_id = 1"), "description event_time actor") == [
        (
            "Inventario actualizado. Cantidad cambió de2 a 7 en sucursal 7",
            str(confirmed_at),
            "ana",
        )
    ]


def test_order_cancelled_in_ledger_is_not_confirmed(spark, shop, output):
    source = shop(statuses((1, 1, "Cancelado")))
    restock.restock_on_confirm(spark, source, output)
    confirmed_df = restock.confirm_pending_orders(spark, source, output)
    assert values(confirmed_df, "order_id ordered on_hand_before on_hand_after") == [
        (2, 5, 2, 7)
    ]


@pytest.mark.parametrize(
    "jobs", [*permutations(["statuses", "restocks", "counts"])], ids="-".join
)
def test_jobs_sharing_output_stay_consistent_or_raise_conflict(
    spark, shop, output, jobs
):
    updates = statuses((1, 1, "Confirmado"), (3, 9, "Confirmado"), (4, 2, "Confirmado"))
    source = shop(updates + make_rows("seq stock_id new_quantity", (2, 1, 0)))
    jobs_by_name = {
        "statuses": restock.apply_order_statuses,
        "restocks": restock.restock_on_confirm,
        "counts": restock.stock_count_audit,
    }
    first_job, *later_jobs = jobs
    jobs_by_name[first_job](spark, source, output)
    for job in later_jobs:
        if (first_job, job) == ("counts", "restocks"):
            jobs_by_name[job](spark, source, output)
        else:
            with pytest.raises(LedgerConflictError):
                jobs_by_name[job](spark, source, output)

    store = TableStore(spark, output)
    assert values(store[REJECTED_UPDATES_TABLE], "seq") == [3]
    assert values(store["purchase_orders"], "status") == ["Confirmado"] * 2
    if first_job != "statuses":
        expected_log = {
            "restocks": [(1, 5), (4, 10)],
            "counts": [(1, 5), (2, 0), (4, 5)],
        }[first_job]
        assert (
            values(store["stock_audit"].orderBy("log_id"), "seq new_quantity")
            == expected_log
        )
        assert values(store["branch_stock"], "quantity") == [expected_log[-1][1]]


def test_stock_counts_and_restocks_must_be_applied_in_sequence_order(
    spark, shop, output
):
    restock.restock_on_confirm(spark, shop(statuses((1, 1, "Confirmado"))), output)
    stock_counts = make_rows("seq stock_id new_quantity", (5, 1, 9))
    log_df = restock.stock_count_audit(spark, shop(stock_counts), output)
    assert sorted_values(log_df, "seq old_quantity new_quantity") == [
        (1, 2, 5),
        (5, 5, 9),
    ]
    with pytest.raises(
        LedgerConflictError, match="Update 4 of stock row 1 belongs before update 5"
    ):
        restock.restock_on_confirm(spark, shop(statuses((4, 2, "Confirmado"))), output)


def test_batch_reads_and_rewrites_only_affected_partitions(
    spark, tables, tmp_path, output
):
    high_id = 2**30
    source = tables(
        branch_stock=make_rows("stock_id", 1, high_id),
        purchase_orders=make_rows("order_id", 1, high_id),
        purchase_lines=make_rows("order_id stock_id", (1, 1), (high_id, high_id)),
    )
    ledger = StockLedger(spark, source, output)
    files_read = set()

    def apply_and_list_files(*update) -> set[str]:
        write_to_inbox(tmp_path / "inbox", "row_updates", statuses(update))
        start_status_updates_stream(ledger, tmp_path / "inbox").awaitTermination()
        return {*ledger.orders.inputFiles(), *ledger.stock.inputFiles()}

    files_before = apply_and_list_files(1, high_id, "Confirmado")
    with before_storing(lambda df: files_read.update(df.inputFiles())):
        files_after = apply_and_list_files(2, 1, "Confirmado")
    affected_files = {path for path in files_before if "=0/" in path}
    assert len(files_before) == 4 and len(affected_files) == 2
    assert files_read & files_before == files_before - files_after == affected_files
    assert values(ledger.stock, "quantity") == [2, 2]


@pytest.fixture
def large_shop(tables, monkeypatch):
    """4,096 stock rows in eight range partitions, with a pending one-unit order for each row."""
    monkeypatch.setattr(layouts, "RANGE_BITS", 9)
    ids = range(4096)
    return tables(
        branch_stock=make_rows("stock_id", *ids),
        purchase_orders=make_rows("order_id", *ids),
        purchase_lines=make_rows("order_id stock_id", *zip(ids, ids)),
    )


def test_batch_io_scales_with_changed_rows_across_all_partitions(
    spark, large_shop, tmp_path, output
):
    ledger = StockLedger(spark, large_shop, output)
    log_file_reads = []
    log_snapshots = []
    for batch in range(9):
        updates = [(batch * 100 + n, batch + n * 100, "Confirmado") for n in range(40)]
        write_to_inbox(tmp_path / "inbox", "row_updates", statuses(*updates))
        files_read, rows_written = set(), count_written_rows(
            output, STOCK_TABLE
        ) + count_written_rows(output, ORDERS_TABLE)
        with before_storing(lambda df: files_read.update(df.inputFiles())):
            start_status_updates_stream(ledger, tmp_path / "inbox").awaitTermination()
        rows_written = (
            count_written_rows(output, STOCK_TABLE)
            + count_written_rows(output, ORDERS_TABLE)
            - rows_written
        )
        assert (
            rows_written == 2 * 4096
            if batch == 0
            else 2 * 40 <= rows_written <= 2 * 40 * (batch + 1)
        )
        assert sum(f"/{STOCK_TABLE}/" in path for path in files_read) <= 8 * (
            layouts.MERGE_PARTS + 2
        )
        log_file_reads.append(
            sum(
                f"/{AUDIT_LOG_TABLE}/" in path or f"/{PROCESSED_UPDATES_TABLE}/" in path
                for path in files_read
            )
        )
        log_snapshots.append(
            sorted_values(ledger.log, "log_id seq record_id description")
        )

    assert count_written_rows(output, STOCK_TABLE) <= 4096 + 3 * 8 * 40
    # The audit and processed-updates logs are read only for compaction.
    assert (
        log_file_reads == [0, 0, 0, 2 * 4, 0, 0, 0, 2 * 5, 0]
        and len(ledger.log.inputFiles()) == 2
    )
    assert all(
        log == log_snapshots[-1][: 40 * (batch + 1)]
        for batch, log in enumerate(log_snapshots)
    )
    assert dict(values(ledger.stock.groupBy("quantity").count())) == {
        1: 4096 - 360,
        2: 360,
    }


def test_confirming_one_order_writes_only_changed_rows(spark, large_shop, output):
    restock.confirm_pending_orders(spark, large_shop, output, order_id=1)
    confirmed_df = restock.confirm_pending_orders(
        spark, large_shop, output, order_id=4000
    )
    assert values(confirmed_df, "order_id status on_hand_before on_hand_after") == [
        (4000, "Confirmado", 1, 2)
    ]
    assert [
        count_written_rows(output, name)
        for name in (ORDERS_TABLE, STOCK_TABLE, AUDIT_LOG_TABLE)
    ] == [4097, 4097, 2]


def test_confirming_min_and_max_order_ids_scans_only_matching_row_groups(
    spark, large_shop
):
    path = f"{large_shop}/purchase_lines.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=16)
    ledger = StockLedger(spark, large_shop)
    confirmations_df = make_df(spark, "order_id long", 0, 4095).withColumns(
        ledger.by_hand()
    )
    movements_df = ledger.restocks(confirmations_df)
    assert sorted(row.stock_id for row in movements_df.collect()) == [0, 4095]
    assert count_scanned_rows(movements_df) == 2 * 16


def test_restocks_only_on_pending_to_confirmed_transition(spark, shop):
    updates = statuses(
        (1, 1, "Confirmado"),
        (2, 1, "CONFIRMADO"),
        (3, 1, "Pendiente"),
        (4, 1, "Perdido"),
        (5, 1, "Confirmado"),
        (6, 1, "Cancelado"),
        (7, 2, "Recibido"),
        (8, 2, "Confirmado"),
    )
    assert values(restock.restock_on_confirm(spark, shop(updates))) == [
        (1, 7, 1, 2, 2, 6, 8)
    ]


def test_updates_apply_exactly_once_across_retries_and_incremental_runs(
    spark, shop, output
):
    updates = statuses(
        (1, 1, "Confirmado"), (1, 1, "Confirmado"), (2, 9, "Confirmado"), (3, 2, "")
    )
    with stopping_at(1), pytest.raises(InterruptedError):
        restock.restock_on_confirm(spark, shop(updates), output)
    assert not list(TableStore(spark, output))

    restock.restock_on_confirm(spark, shop(updates), output)
    log_df = restock.stock_audit_log(
        spark, shop(updates + statuses((4, 2, "Confirmado"))), output
    )

    assert sorted_values(log_df, "log_id seq old_quantity new_quantity") == [
        (1, 1, 2, 5),
        (2, 4, 5, 10),
    ]
    store = TableStore(spark, output)
    assert values(store["branch_stock"], "quantity") == [10]
    assert values(store["purchase_orders"], "status") == ["Confirmado"] * 2
    assert sorted_values(store[REJECTED_UPDATES_TABLE], "seq reason") == [
        (2, "unknown_order"),
        (3, "unlisted_status"),
    ]


def test_stock_counts_and_restocks_interleave(spark, shop, output):
    stock_counts = make_rows(
        "seq stock_id new_quantity", (2, 1, 0), (3, 1, 0), (5, 9, 1), (6, 1, None)
    )
    source = shop(stock_counts + statuses((1, 1, "Confirmado"), (4, 2, "Confirmado")))
    restock.stock_count_audit(spark, source, output)
    ledger = StockLedger(spark, source, output)
    assert sorted_values(ledger.log, LOG_COLUMNS) == [
        (1, "restock", 2, 5),
        (2, "count", 5, 0),
        (3, "count", 0, 0),
        (4, "restock", 0, 5),
    ]
    assert values(ledger.stock, "quantity") == [5]
    assert sorted_values(ledger.store[REJECTED_UPDATES_TABLE], "reason") == [
        "no_quantity",
        "unknown_stock_row",
    ]


def test_replaying_old_updates_does_not_overwrite_newer_statuses(spark, shop, output):
    old_updates = statuses((1, 1, "en camino"), (2, 1, None))
    new_updates = statuses((3, 1, "recibido"))
    for updates in (old_updates + new_updates, old_updates):
        restock.apply_order_statuses(spark, shop(updates), output)
    store = TableStore(spark, output)
    assert sorted_values(store["purchase_orders"], "status") == [
        "Pendiente",
        "Recibido",
    ]
    assert values(store[REJECTED_UPDATES_TABLE], "seq reason") == [
        (2, "unlisted_status")
    ]


def test_stream_recovers_from_failures_and_late_updates_can_be_repaired(
    spark, shop, tmp_path, output
):
    columns = "seq order_id new_status arrived_at"
    on_time = make_rows(
        columns, (2, 1, "En camino", "2026-01-01"), (3, 2, "Confirmado", "2026-01-01")
    )
    late = make_rows(columns, (1, 1, "Confirmado", "2026-01-02"))
    source = shop(on_time + late)
    inbox = tmp_path / "inbox"

    def run_stream() -> StockLedger:
        ledger = StockLedger(spark, source, output)
        start_status_updates_stream(ledger, inbox).awaitTermination()
        return ledger

    write_to_inbox(inbox, "row_updates", on_time)
    with stopping_at(1), pytest.raises(StreamingQueryException):
        run_stream()
    committed_version = run_stream().store.version
    delete_last_commit(output)
    assert run_stream().store.version == committed_version

    write_to_inbox(inbox, "row_updates", late + on_time[1:])
    ledger = run_stream()
    assert values(ledger.log, LOG_COLUMNS) == [(1, "restock", 2, 7)]
    assert values(ledger.store[REJECTED_UPDATES_TABLE], "seq reason") == [(1, "stale")]

    for _ in range(2):
        assert values(restock.late_update_repair(spark, source, output)) == [
            (1, 7, 10, 3)
        ]
    ledger = StockLedger(spark, source, output)
    assert sorted_values(ledger.log, LOG_COLUMNS) == [
        (1, "restock", 2, 7),
        (2, "repair", 7, 10),
    ]
    assert values(ledger.stock, "quantity") == [10]
