"""Tests for point-in-time queries on the stock ledger."""

from datetime import date, datetime
from os.path import dirname

import pytest

from horma.jobs.history import StockHistory
from horma.jobs.ledger import AUDIT_LOG_TABLE, ORDERS_TABLE, STOCK_TABLE
from tests.support import (
    assert_matches_reference_sql,
    make_rows,
    sorted_values,
    stopping_at,
)


def test_daily_snapshots_are_unchanged_by_later_updates_and_compaction(
    spark, tables, output
):
    statuses = make_rows(
        "seq order_id new_status changed_at",
        (1, 1, "Confirmado", "2026-01-03"),
        (2, 9, "Confirmado", "2026-01-02"),
        (4, 1, "pendiente", "2026-01-05"),
        (5, 1, "Perdido", "2026-01-07"),
    )
    counts = make_rows("seq stock_id new_quantity changed_at", (3, 1, 0, "2026-01-03"))
    source = tables(
        branch_stock=make_rows(
            "stock_id branch_id quantity", (1, 7, 0), (2, 7, -1), (3, 8, 4)
        ),
        purchase_orders=make_rows(
            "order_id status", (1, "PENDIENTE"), (2, "Pendiente")
        ),
        purchase_lines=make_rows(
            "order_id stock_id quantity", (1, 1, 3), (2, 2, 5), (9, 1, 100)
        ),
        row_updates=statuses + counts,
    )
    history = StockHistory(spark, source, output)
    updates_df = history.ledger.source["row_updates"]
    history.add_updates(updates_df.where("seq <= 3"))
    with stopping_at(2), pytest.raises(InterruptedError):
        history.confirm(2)
    history.confirm(2, at=datetime(2026, 1, 4, 9))
    history.add_updates(updates_df)
    log_before_compaction = sorted_values(history.ledger.log)
    history.compact()

    history = StockHistory(spark, source, output)
    assert sorted_values(history.ledger.log) == log_before_compaction
    assert all(
        len({*map(dirname, df.inputFiles())}) == 1 for df in history.store.values()
    )
    positions_df = history.daily_positions()
    assert sorted_values(positions_df.where("branch_id = 7").drop("branch_id")) == [
        ("2026-01-02", 2, 1, 5),
        ("2026-01-03", -1, 2, 5),
        ("2026-01-04", 4, 1, 0),
        ("2026-01-05", 4, 1, 3),
        ("2026-01-07", 4, 1, 3),
    ]
    assert (
        sorted_values(positions_df.where("branch_id = 8").drop("day"))
        == [(8, 4, 0, 0)] * 5
    )

    def get_state_as_of(day: int) -> tuple:
        snapshot = history.as_of(date(2026, 1, day))
        return (
            [
                status
                for _, status in sorted_values(
                    snapshot[ORDERS_TABLE], "order_id status"
                )
            ],
            [
                quantity
                for _, quantity in sorted_values(
                    snapshot[STOCK_TABLE], "stock_id quantity"
                )
            ],
            sorted_values(snapshot[AUDIT_LOG_TABLE], "log_id"),
        )

    assert get_state_as_of(1) == (["PENDIENTE", "Pendiente"], [0, -1, 4], [])
    assert get_state_as_of(2) == (["Confirmado", "Pendiente"], [3, -1, 4], [1])
    assert get_state_as_of(4) == (["Confirmado", "Confirmado"], [0, 4, 4], [1, 2, 3])
    assert get_state_as_of(6) == (["Pendiente", "Confirmado"], [0, 4, 4], [1, 2, 3])


def test_late_update_after_confirmation_preserves_earlier_snapshots(spark, tables):
    updates = [
        (seq, order, "Pendiente", f"2026-01-0{seq}")
        for seq, order in enumerate([9, 1, 9], 1)
    ]
    source = tables(
        **dict.fromkeys(["branch_stock", "purchase_orders", "purchase_lines"], [{}]),
        row_updates=make_rows("seq order_id new_status changed_at", *updates),
    )
    history = StockHistory(spark, source)
    history.add_updates(history.ledger.source["row_updates"].where("seq != 2"))
    history.confirm(1, at=datetime(2020, 1, 1))
    history.add_updates(history.ledger.source["row_updates"])
    assert sorted_values(history.daily_positions(), "day on_hand pending") == [
        ("2026-01-01", 1, 1),
        ("2026-01-02", 1, 1),
        ("2026-01-03", 2, 1),
    ]
    assert sorted_values(history.as_of(date(2026, 1, 1))[ORDERS_TABLE], "status") == [
        "Pendiente"
    ]


def test_overlapping_incremental_batches_match_full_history(spark, small_chain):
    history = StockHistory(spark, small_chain)
    updates_df = history.ledger.source["row_updates"]
    for max_seq in updates_df.approxQuantile("seq", [0.3, 0.9, 1.0], 0):
        history.add_updates(updates_df.where(updates_df.seq <= max_seq))
    assert_matches_reference_sql(
        history.daily_positions(), "daily_stock_position", small_chain
    )
