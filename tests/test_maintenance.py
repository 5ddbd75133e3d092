"""Tests for the tables published by the maintenance jobs."""

from collections import ChainMap

import pytest

from horma.jobs import deletes, keys, mart, upkeep
from horma.operators.cascade import (
    apply_deletes,
    apply_key_changes,
    trace_deletes,
    validate_key_changes,
)
from horma.plans.integrity import check_foreign_keys
from horma.sources.dump import load_tables
from horma.sources.dump_schema import DUMP
from horma.sources.retail import RETAIL, open_tables, find_schema_errors
from horma.sources.store import TableStore
from horma.sources.text_files import split_lines
from tests.support import (
    assert_matches_reference_sql,
    before_storing,
    make_df,
    make_rows,
    sorted_values,
    stopping_at,
    values,
)


def run_job_and_open_tables(spark, job, source, output) -> ChainMap:
    job(spark, source, output)
    return ChainMap(TableStore(spark, output), open_tables(spark, source))


@pytest.mark.parametrize(
    "job",
    [
        deletes.delete_supplier_cascade,
        deletes.delete_model_restrict,
        keys.update_key_cascade,
        keys.update_key_restrict,
    ],
)
def test_job_preserves_schemas_and_creates_no_orphans(
    spark, awkward_chain, output, job
):
    result_tables = run_job_and_open_tables(spark, job, awkward_chain, output)
    published_names = set(result_tables.maps[0]) & set(RETAIL)
    assert not find_schema_errors(spark, result_tables, published_names)
    assert all(
        result_tables[name].columns == RETAIL[name].columns for name in published_names
    )
    orphans_before = set(values(check_foreign_keys(spark, awkward_chain)))
    assert set(values(check_foreign_keys(spark, result_tables))) <= orphans_before


@pytest.mark.parametrize(
    "job", [keys.merge_duplicate_skus, upkeep.backfill_sale_totals]
)
def test_job_is_idempotent(spark, awkward_chain, tmp_path, job):
    first_run = run_job_and_open_tables(spark, job, awkward_chain, tmp_path / "once")
    second_run = run_job_and_open_tables(spark, job, first_run, tmp_path / "twice")
    for name in set(first_run.maps[0]) & set(RETAIL):
        assert sorted_values(second_run[name]) == sorted_values(first_run[name])


@pytest.fixture(scope="module")
def restored(spark):
    """Load two brands with one model and one SKU each. Only SKU 2 has stock and sales records."""
    inserts = {
        "marcas": "(1,'Sol'),(2,'Luna')",
        "modelos": "(1,'a','',1,NULL,1),(2,'b','',1,NULL,2)",
        "inventario": "(1,1,1,1),(2,1,2,1)",
        "inventario_sucursales": "(7,1,2,0)",
        "detalle_ventas": "(9,2,1,1)",
    }
    text = "\n".join(
        f"INSERT INTO `{name}` VALUES {rows};" for name, rows in inserts.items()
    )
    return load_tables(
        split_lines(make_df(spark, "file_name string, content string", ("a", text)))
    )


def test_restrict_constraint_blocks_entire_cascading_delete(restored):
    requests_df = restored["marcas"].selectExpr("marca_id", "marca_id AS request")
    result_tables, blocking_df = apply_deletes(
        DUMP, restored, trace_deletes(DUMP, restored, "marcas", requests_df)
    )
    remaining_ids = {
        name: values(df, DUMP[name].id_column) for name, df in result_tables.items()
    }
    assert remaining_ids == {"marcas": [2], "modelos": [2], "inventario": [2]}
    assert sorted_values(blocking_df, "table_name") == [
        "detalle_ventas",
        "inventario_sucursales",
    ]


def test_key_update_cascades_despite_on_delete_restrict(spark, restored):
    mapping_df = make_df(spark, "old_key bigint, new_key bigint", (2, 20))
    validated_changes = validate_key_changes(DUMP, restored, "inventario", mapping_df)
    result_tables = apply_key_changes(DUMP, restored, "inventario", validated_changes)
    assert {
        name: sorted_values(df, "inventario_id") for name, df in result_tables.items()
    } == {
        "inventario": [1, 20],
        "inventario_sucursales": [20],
        "detalle_proveedores": [],
        "detalle_ventas": [20],
    }


def test_supplier_delete_cascades_to_lines_and_keeps_existing_orphans(
    spark, tables, output
):
    source = tables(
        purchase_orders=make_rows(
            "order_id supplier_id status", (1, 1, "Cancelado"), (2, 2, "Recibido")
        ),
        purchase_lines=make_rows("order_id", 1, 2, 99),
    )
    result_tables = run_job_and_open_tables(
        spark, deletes.delete_supplier_cascade, source, output
    )
    assert values(result_tables["purchase_orders"], "order_id") == [2]
    assert sorted_values(result_tables["purchase_lines"], "order_id") == [2, 99]


def test_zero_quantity_stock_row_blocks_model_delete(spark, tables, output):
    source = tables(
        shoe_models=make_rows("model_id", 1, 2),
        skus=make_rows("sku_id model_id", (1, 1), (2, 1), (3, 2)),
        branch_stock=make_rows("stock_id sku_id quantity", (8, 1, 0)),
    )
    result_tables = run_job_and_open_tables(
        spark, deletes.delete_model_restrict, source, output
    )
    assert values(result_tables["shoe_models"], "model_id") == [1]
    assert sorted_values(result_tables["skus"], "sku_id") == [1, 2]
    assert values(result_tables["blocking_rows"], "model_id table_name stock_id") == [
        (1, "branch_stock", 8)
    ]


def test_sku_merge_aggregates_lines_and_maps_removed_ids(spark, tables, output):
    source = tables(
        skus=make_rows("sku_id", 1, 2),
        branch_stock=make_rows("stock_id sku_id quantity", (5, 2, 4), (6, 1, -1)),
        receipt_lines=make_rows(
            "sku_id quantity subtotal", (1, 1, 10), (2, 2, 25), (9, 1, 1)
        ),
        purchase_lines=make_rows(
            "stock_id quantity unit_cost", (5, 3, 10), (6, -1, 30), (9, 1, 1)
        ),
    )
    result_tables = run_job_and_open_tables(
        spark, keys.merge_duplicate_skus, source, output
    )
    assert values(result_tables["skus"], "sku_id") == [1]
    assert values(result_tables["branch_stock"], "stock_id sku_id quantity") == [
        (5, 1, 3)
    ]
    assert sorted_values(result_tables["receipt_lines"]) == [
        (1, 1, 3, "35.00"),
        (1, 9, 1, "1.00"),
    ]
    assert sorted_values(result_tables["purchase_lines"]) == [
        (1, 5, 2, "15.00"),
        (1, 9, 1, "1.00"),
    ]
    assert (values(result_tables["sku_map"]), values(result_tables["stock_map"])) == (
        [(2, 1)],
        [(6, 5)],
    )


def test_interrupted_merge_preserves_summary_and_retries_are_idempotent(
    spark, tables, output
):
    source = tables(
        receipts=make_rows("sale_id sale_date", (1, "2025-11-30"), (2, "2025-12-01")),
        receipt_lines=make_rows(
            "sale_id sku_id quantity", (1, 1, 3), (2, 1, 4), (2, 2, 5)
        ),
    )
    with stopping_at(2), pytest.raises(InterruptedError):
        upkeep.refresh_product_stats(spark, source, output)
    assert values(TableStore(spark, output)[upkeep.SUMMARY_TABLE], "sku_id units") == [
        (1, 3)
    ]
    input_files = set()
    with before_storing(lambda df: input_files.update(df.inputFiles())):
        for _ in range(2):
            summary_df = upkeep.refresh_product_stats(spark, source, output)
    assert input_files and not [path for path in input_files if source in path]
    assert_matches_reference_sql(summary_df, "refresh_product_stats", source)


def test_mart_is_replaced_atomically(spark, tables, output):
    def build_mart(day: str):
        source = tables(
            receipts=make_rows("sale_date", day),
            receipt_lines=make_rows("sale_id", 1, 9),
        )
        return mart.build_sales_mart(spark, source, output)

    build_mart("2025-01-31")
    with stopping_at(2), pytest.raises(InterruptedError):
        build_mart("2025-02-01")
    assert values(TableStore(spark, output)[mart.MART_TABLE], "sale_month") == [
        "2025-01"
    ]
    rebuilt_df = build_mart("2025-03-01")
    assert values(rebuilt_df, "sku_id model branch state sale_month") == [
        (1, *[None] * 3, "2025-03")
    ]
    assert all("/sale_month=2025-03/" in path for path in rebuilt_df.inputFiles())
    assert values(TableStore(spark, output)[mart.ORPHAN_LINES_TABLE], "sale_id") == [9]
