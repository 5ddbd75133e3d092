import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from horma.functions.dates import CLOSING_DATE
from horma.sources.store import TableStore
from horma.streaming import replay, sales, stock
from horma.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_reference_sql,
    write_to_inbox,
    delete_last_commit,
    make_df,
    make_rows,
    sorted_values,
    stopping_at,
    values,
)


def test_running_stream_counts_late_receipts_after_future_dated_receipts(
    spark, tmp_path, output
):
    store = TableStore(spark, output)
    inbox = tmp_path / "inbox"
    columns = "sale_id sale_date total seller_id"
    write_to_inbox(
        inbox,
        "receipts",
        make_rows(columns, (1, "2023-01-01", 5, 1), (2, "2099-01-01", None, 1)),
    )
    sellers_df = make_df(spark, "seller_id bigint, branch_id bigint", (1, 7))
    query = sales.start_daily_revenue_stream(
        store, inbox, sellers_df, TriggerConfig("1 second", files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        write_to_inbox(
            inbox,
            "receipts",
            make_rows(columns, (3, "2023-01-01", -2, 1), (4, "2023-01-01", 9, 8)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_values(store[sales.DAILY_REVENUE]) == [
        (7, "2023-01-01", 2, 0, "3.00", "5.00"),
        (7, "2099-01-01", 1, 1, None, None),
    ]
    assert values(store[sales.UNKNOWN_SELLERS], "sale_id") == [4]


def test_unmatched_lines_are_buffered_across_restarts(spark, tmp_path, output):
    receipts_inbox = tmp_path / "receipts"
    lines_inbox = tmp_path / "lines"

    def run_stream() -> TableStore:
        store = TableStore(spark, output)
        sales.start_product_sales_stream(
            store, receipts_inbox, lines_inbox
        ).awaitTermination()
        return store

    write_to_inbox(receipts_inbox, "receipts", make_rows("sale_id", 1))
    write_to_inbox(
        lines_inbox, "receipt_lines", make_rows("sale_id quantity", (2, 20), (3, 300))
    )
    assert values(run_stream()[sales.PRODUCT_STATS]) == []

    write_to_inbox(receipts_inbox, "receipts", make_rows("sale_id", 2))
    write_to_inbox(lines_inbox, "receipt_lines", make_rows("sale_id quantity", (1, 1)))
    run_stream()
    delete_last_commit(output)
    store = run_stream()
    assert values(store[sales.PRODUCT_STATS], "units sales") == [(21, 2)]
    assert values(store[sales.PENDING_LINES], "sale_id") == [3]


def test_late_receipt_merges_two_sessions(spark, tmp_path, output):
    def ingest_and_get_sessions(*sale_dates: str) -> list:
        write_to_inbox(
            tmp_path / "inbox", "receipts", make_rows("sale_date", *sale_dates)
        )
        store = TableStore(spark, output)
        sales.start_customer_sessions_stream(
            store, tmp_path / "inbox", CLOSING_DATE
        ).awaitTermination()
        sessions_df = sales.customer_spells(store, CLOSING_DATE)
        return sorted_values(sessions_df, "first_sale last_sale sales outcome")

    assert ingest_and_get_sessions("2025-01-01", "2025-04-02", "2026-01-01") == [
        ("2025-01-01", "2025-01-01", 1, "returned"),
        ("2025-04-02", "2025-04-02", 1, "lapsed"),
    ]
    assert ingest_and_get_sessions("2025-04-01") == [
        ("2025-01-01", "2025-04-02", 3, "lapsed")
    ]


def test_restart_with_later_as_of_date_matches_fresh_run(spark, tables, output):
    purchases = [
        (1, "2025-12-01"),
        (2, "2025-12-01"),
        (2, "2026-01-02"),
        (2, "2026-04-02"),
    ]
    source = tables(
        receipts=make_rows("customer_id sale_date", *purchases, (2, "2026-07-01"))
    )
    replay.stream_customer_lapses(spark, source, output)
    for output_dir in (output, None):
        sessions_df = replay.stream_customer_lapses(
            spark, source, output_dir, as_of=date(2026, 6, 30)
        )
        assert sorted_values(sessions_df, "customer_id last_sale sales outcome") == [
            (1, "2025-12-01", 1, "lapsed"),
            (2, "2026-04-02", 3, "active"),
        ]
    with pytest.raises(ValueError, match="up to 2025-12-31"):
        sales.customer_spells(TableStore(spark, output), date(2025, 6, 30))


def test_late_arriving_dump_file_does_not_overwrite_newer_data(spark, tmp_path, output):
    inbox = tmp_path / "dump"
    inbox.mkdir()
    insert_prefix = "INSERT INTO `inventario_sucursales` VALUES "
    # The invalid tuple and the truncated line are synthetic test data.
    files = {
        "b.sql": "(1,1,1,5),(1,1,1,6);",
        "a.sql": f"(1,1,1,7),(2,1,1,NULL);\n{insert_prefix}(3,",
    }
    for age_years, (name, text) in enumerate(files.items()):
        (inbox / name).write_text(insert_prefix + text)
        mtime = time.time() - age_years * 365 * 24 * 3600
        os.utime(inbox / name, (mtime, mtime))
        store = TableStore(spark, output)
        stock.start_dump_stock_stream(store, inbox).awaitTermination()
    assert values(store[stock.DUMP_STOCK], "quantity file_name versions") == [
        (6, "dump/b.sql", 3)
    ]
    assert sorted_values(store[stock.QUARANTINE], "reason") == [
        "broken_line",
        "invalid",
    ]


def test_interrupted_replay_resumes(spark, awkward_chain, output):
    with stopping_at(2), pytest.raises(StreamingQueryException):
        replay.stream_branch_daily_revenue(spark, awkward_chain, output, deliveries=4)
    for _ in range(2):
        result_df = replay.stream_branch_daily_revenue(
            spark, awkward_chain, output, deliveries=4
        )
    assert_matches_reference_sql(
        result_df, "stream_branch_daily_revenue", awkward_chain
    )


def test_stream_rejects_existing_store_with_missing_checkpoint(spark, tmp_path, output):
    store = TableStore(spark, output)
    store.publish({}, last_batch=3)
    (tmp_path / "inbox").mkdir()
    with pytest.raises(RuntimeError, match="checkpoint"):
        sales.start_customer_sessions_stream(store, tmp_path / "inbox", CLOSING_DATE)
