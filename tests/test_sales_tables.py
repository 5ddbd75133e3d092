"""Tests for bucketed sales tables and incremental corrections to product statistics."""

import random
from collections import ChainMap
from datetime import date, timedelta
from decimal import Decimal

import pytest

from horma.jobs.corrections import (
    LINES,
    RECEIPTS,
    STATS_TABLE,
    CorrectionBatch,
    apply_corrections,
    summarize_sales,
)
from horma.jobs.tickets import register_sales_tables, store_sale_tickets
from horma.plans.products import product_sales_stats
from horma.sources import layouts
from horma.sources.retail import RETAIL, open_tables
from horma.sources.store import TableStore
from tests.support import (
    assert_matches_reference_sql,
    before_storing,
    executed_plan,
    make_df,
    make_rows,
    count_written_rows,
    sorted_values,
    stopping_at,
    values,
)

STATS_COLUMNS = "sku_id units sales first_sale last_sale"


def test_bucketed_receipts_and_lines_join_without_shuffle(
    at_scale, small_chain, output
):
    tickets_df = store_sale_tickets(at_scale, small_chain, output, buckets=4)
    assert "Exchange" not in executed_plan(tickets_df)
    joined_df = at_scale.sql(
        "SELECT sale_id, sum(subtotal) FROM stored_receipts JOIN stored_receipt_lines"
        " USING (sale_id) GROUP BY sale_id"
    )
    assert (
        "Exchange" not in executed_plan(joined_df) and len(joined_df.inputFiles()) == 8
    )

    db = ChainMap(
        register_sales_tables(TableStore(at_scale, output)),
        open_tables(at_scale, small_chain),
    )
    report_df = product_sales_stats(at_scale, db)
    assert "hashpartitioning(sale_id" not in executed_plan(report_df)
    assert_matches_reference_sql(report_df, "product_sales_stats", small_chain)


def test_rewriting_sales_replaces_tables_and_retains_old_files(spark, tables, output):
    for sale_id in (1, 2):
        lines = make_rows("sale_id sku_id", (2, 8), (2, 3), (9, 1))
        source = tables(receipts=make_rows("sale_id", sale_id, 5), receipt_lines=lines)
        tickets_df = store_sale_tickets(spark, source, output)
    assert sorted_values(tickets_df.select("sale_id", "lines.sku_id")) == [
        (2, [3, 8]),
        (5, []),
    ]
    assert sorted_values(spark.sql("SELECT sale_id FROM stored_receipt_lines")) == [
        2,
        2,
        9,
    ]
    assert sorted_values(TableStore(spark, output, version=1)[RECEIPTS], "sale_id") == [
        1,
        5,
    ]
    spark.range(1).createOrReplaceTempView("own_receipts")
    with pytest.raises(ValueError, match="drop it yourself"):
        register_sales_tables(TableStore(spark, output), "own_")


def make_receipts_df(spark, sale_dates: dict):
    rows = [
        (sale_id, day, "10:00:00", None, 1, 1) for sale_id, day in sale_dates.items()
    ]
    return make_df(spark, RETAIL[RECEIPTS].ddl, *rows)


def make_lines_df(spark, quantities: dict):
    rows = [(*key, quantity, Decimal(1)) for key, quantity in quantities.items()]
    return make_df(spark, RETAIL[LINES].ddl, *rows)


def test_random_corrections_match_full_recompute(spark, output):
    rng = random.Random(4)
    store = TableStore(spark, output)

    def generate_sale_dates(count: int) -> dict:
        days = [date(2025, 1, 1) + timedelta(n) for n in range(12)]
        return {rng.randrange(40): rng.choice(days) for _ in range(count)}

    def generate_lines(count: int) -> dict:
        keys = [(rng.randrange(40), rng.randrange(22)) for _ in range(count)]
        return {key: rng.randint(-1, 3) for key in keys}

    def compute_expected_stats(sku_id: int) -> tuple:
        quantities = {
            sale_id: qty
            for (sale_id, line_sku_id), qty in lines.items()
            if line_sku_id == sku_id
        }
        days = [str(dates[sale_id]) for sale_id in quantities if sale_id in dates]
        return (
            sku_id,
            sum(quantities.values()),
            len(quantities),
            min(days, default=None),
            max(days, default=None),
        )

    dates, lines = generate_sale_dates(70), generate_lines(70)
    sales_tables = {
        RECEIPTS: make_receipts_df(spark, dates),
        LINES: make_lines_df(spark, lines),
    }
    summarize_sales(
        {"skus": make_df(spark, "sku_id long", *range(20)), **sales_tables}, store
    )
    for step in range(3):
        new_dates = generate_sale_dates(6)
        new_lines = generate_lines(8)
        deleted_sales, deleted_lines = rng.sample(range(40), 9), rng.sample(
            sorted(lines), 6
        )
        batch = CorrectionBatch(
            f"step {step}",
            make_receipts_df(spark, new_dates),
            make_lines_df(spark, new_lines),
            make_df(spark, "sale_id long", *deleted_sales, *deleted_sales),
            make_df(spark, "sale_id long, sku_id long", *deleted_lines, (99, 99)),
        )
        apply_corrections(store, batch)
        dates = {
            sale_id: day
            for sale_id, day in dates.items()
            if sale_id not in deleted_sales
        } | new_dates
        lines = {
            k: qty
            for k, qty in lines.items()
            if k[0] not in deleted_sales and k not in deleted_lines
        }
        lines |= new_lines
        assert sorted_values(store[STATS_TABLE], STATS_COLUMNS) == [
            compute_expected_stats(sku_id) for sku_id in range(20)
        ]
    assert sorted_values(store[LINES], "sale_id sku_id") == sorted(lines)


def test_correction_reads_only_affected_partitions_and_is_idempotent(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(layouts, "RANGE_BITS", 4)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(64)]
    source = tables(
        skus=make_rows("sku_id", *range(8)),
        receipts=make_rows("sale_id sale_date", *enumerate(days)),
        receipt_lines=make_rows("sale_id sku_id", *[(n, n % 8) for n in range(64)]),
    )
    store = TableStore(spark, output)
    input_files = set()
    summarize_sales(open_tables(spark, source), store)
    delete_batch = CorrectionBatch(
        "purge", deleted_receipts=make_df(spark, "sale_id long", 63)
    )
    with stopping_at(2), pytest.raises(InterruptedError):
        apply_corrections(store, delete_batch)
    assert sorted_values(store[STATS_TABLE], STATS_COLUMNS)[7] == (
        7,
        8,
        8,
        "2025-01-08",
        "2025-03-05",
    )

    rows_written_before = count_written_rows(output, STATS_TABLE)
    with before_storing(lambda df: input_files.update(df.inputFiles())):
        apply_corrections(store, delete_batch)
    assert sorted_values(store[STATS_TABLE], STATS_COLUMNS)[7] == (
        7,
        7,
        7,
        "2025-01-08",
        "2025-02-25",
    )
    sales_files = [path for path in input_files if "/receipt" in path]
    assert len(sales_files) == 2 and all("key_range=3" in path for path in sales_files)
    assert count_written_rows(output, STATS_TABLE) == rows_written_before + 1

    apply_corrections(
        store, CorrectionBatch("again", lines=make_lines_df(spark, {(63, 7): 5}))
    )
    apply_corrections(store, delete_batch)
    assert values(store[STATS_TABLE].where("sku_id = 7"), "units units_per_sale") == [
        (12, "1.5000")
    ]
    duplicate_keys_df = make_lines_df(spark, {(1, 1): 1}).union(
        make_lines_df(spark, {(1, 1): 2})
    )
    with pytest.raises(ValueError, match="several receipt_lines"):
        apply_corrections(store, CorrectionBatch("clash", lines=duplicate_keys_df))
