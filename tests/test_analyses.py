"""Test stock, product, customer and integrity analyses against hand-calculated results."""

from datetime import timedelta

from horma.functions.dates import CLOSING_DATE
from horma.jobs.restock import order_status_history
from horma.plans import customers, demand, integrity, inventory, margins, products
from horma.recipes.aggregates import stock_report
from tests.support import make_rows, sorted_values, values

SELLERS = make_rows("seller_id branch_id", *[(n, n) for n in range(1, 6)])
STOCK_COLUMNS = "stock_id branch_id sku_id quantity"
ORDER_COLUMNS = "order_id supplier_id order_date status"
PURCHASE_COLUMNS = "order_id stock_id quantity unit_cost"


def ago(days: int) -> str:
    return str(CLOSING_DATE - timedelta(days))


def sales(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    """Build one single-line receipt per input row."""
    sale_rows = [
        row | {"sale_id": n} for n, row in enumerate(make_rows(columns, *rows))
    ]
    return {"receipts": sale_rows, "receipt_lines": sale_rows}


def test_reorder_list_counts_recent_demand_and_only_pending_orders(spark, tables):
    source = tables(
        sellers=SELLERS,
        branch_stock=make_rows(
            STOCK_COLUMNS, (1, 1, 1, 3), (2, 1, 1, -1), (3, 2, 1, 0), (4, 1, 2, -2)
        ),
        purchase_orders=make_rows(
            ORDER_COLUMNS,
            (1, 11, ago(5), "PENDIENTE"),
            (2, 12, ago(5), "Confirmado"),
            (3, 13, ago(1), "Cancelado"),
        ),
        purchase_lines=make_rows(
            PURCHASE_COLUMNS, (1, 1, 4, 1), (2, 3, 50, 1), (3, 1, 50, 1)
        ),
        **sales(
            "sale_date quantity",
            (ago(0), 6),
            (ago(179), 4),
            (ago(180), 90),
            (ago(-1), 90),
        ),
    )
    assert sorted_values(inventory.stock_reorder_list(spark, source)) == [
        (1, 1, 2, 10, 4, 4, 12),
        (1, 2, -2, 0, 0, 2, None),
    ]


def test_transfers_fill_the_largest_shortfall_first(spark, tables):
    source = tables(
        sellers=SELLERS,
        branch_stock=make_rows(
            STOCK_COLUMNS, (1, 1, 1, 4), (2, 2, 1, 4), (3, 3, 1, -9)
        ),
        **sales("seller_id quantity", (1, -3), (3, 2), (4, 5), (5, 2)),
    )
    assert sorted_values(inventory.stock_transfer_plan(spark, source)) == [
        (1, 1, 4, 4),
        (1, 2, 3, 2),
        (1, 2, 4, 1),
        (1, 2, 5, 1),
    ]


def test_inventory_valuation_uses_latest_purchase_costs(spark, tables):
    source = tables(
        branch_stock=make_rows("stock_id quantity", (1, 5), (2, 3), (3, 1), (4, 0)),
        purchase_orders=make_rows(
            ORDER_COLUMNS,
            (1, 1, ago(9), "Recibido"),
            (2, 1, ago(5), "en camino"),
            (3, 1, ago(5), "Confirmado"),
            (4, 1, ago(1), "Pendiente"),
        ),
        purchase_lines=make_rows(
            PURCHASE_COLUMNS,
            *[(1, 1, 9, 1), (2, 1, 9, 10), (3, 1, 2, 100), (4, 1, 9, 1000)],
            *[(1, 2, 2, "0.05"), (2, 2, -4, 7)],
        ),
    )
    assert sorted_values(inventory.inventory_valuation(spark, source)) == [
        (1, 5, 5, 0, "230.00", ago(5)),
        (2, 3, 2, 1, "0.10", ago(9)),
        (3, 1, 0, 1, "0.00", None),
    ]


def test_gross_margin_uses_latest_cost_as_of_sale_date(spark, tables):
    source = tables(
        skus=make_rows("sku_id model_id", (1, 1), (2, 2)),
        branch_stock=make_rows("stock_id", 1, 2),
        purchase_orders=make_rows(
            ORDER_COLUMNS,
            (1, 1, ago(5), "Pendiente"),
            (2, 1, ago(5), "Recibido"),
            (3, 1, ago(2), "cancelado"),
        ),
        purchase_lines=make_rows(
            PURCHASE_COLUMNS, (1, 2, 1, 7), (2, 1, 1, 8), (2, 2, 0, 10), (3, 1, 1, 99)
        ),
        **sales(
            "sale_date sku_id quantity subtotal",
            *[
                (ago(6), 1, 1, 5),
                (ago(5), 1, 3, 45),
                (ago(1), 1, -1, -15),
                (ago(1), 2, 1, 9),
            ],
        ),
    )
    assert sorted_values(margins.model_gross_margin(spark, source)) == [
        (1, "35.00", 1, "30.00", "20.00", "33.33"),
        (2, "9.00", 1, "0.00", "0.00", None),
    ]


def test_seasonality_wraps_around_year_boundary(spark, tables):
    sale_rows = [("2024-12-31", 1), (ago(0), 2), ("2025-02-01", 3), ("2025-06-01", 2)]
    source = tables(
        skus=[{}], **sales("sale_date quantity", *sale_rows, (ago(-1), 9), (ago(9), -1))
    )
    assert values(demand.product_seasonality(spark, source)) == [
        (1, 8, [0, 3, 0, 0, 0, 2, 0, 0, 0, 0, 0, 3], 2, 0.75)
    ]


def test_gaps_and_streaks_between_sale_days(spark, tables):
    sale_rows = [(ago(days), 1, 1) for days in (-1, 0, 0, 1, 2, 6, 16)] + [
        (ago(3), 1, 0),
        (ago(3), 2, 1),
    ]
    source = tables(**sales("sale_date sku_id quantity", *sale_rows))
    assert sorted_values(demand.product_sale_recurrence(spark, source)) == [
        (1, 5, 4.0, 2.5, 10, 3),
        (2, 1, None, None, None, 1),
    ]


def test_demand_classes_change_at_cumulative_share_thresholds(spark, tables):
    sale_rows = [
        (ago(179), 1, 40),
        (ago(-9), 2, 40),
        (ago(0), 3, 15),
        (ago(0), 4, 5),
        (ago(180), 5, 9),
    ]
    source = tables(
        skus=make_rows("sku_id", *range(1, 7)),
        **sales(
            "sale_date sku_id quantity", *sale_rows, (ago(0), 6, -1), (ago(0), 99, 9)
        ),
    )
    assert sorted_values(demand.product_demand_classes(spark, source)) == [
        (1, 40, 0, "A"),
        (2, 40, 0, "A"),
        (3, 15, 80, "B"),
        (4, 5, 95, "C"),
        (5, 0, 100, "extinct"),
        (6, 0, 100, "never_sold"),
    ]


def test_top_n_keeps_cutoff_ties_per_branch_but_not_overall(spark, tables):
    sale_rows = [(1, sku, units) for sku, units in enumerate([9, 7, 7, 4, 2, 2, 1], 1)]
    source = tables(
        sellers=SELLERS,
        skus=make_rows("sku_id color_id", *[(n, n) for n in range(1, 8)]),
        **sales("seller_id sku_id quantity", *sale_rows, (2, 7, 0)),
    )
    shares = products.product_attribute_shares(spark, source).where(
        "category = 'Color'"
    )
    assert sorted_values(shares, "branch_id id units_rank share_pct") == [
        *[
            (1, 1, 1, "28.13"),
            (1, 2, 2, "21.88"),
            (1, 3, 2, "21.88"),
            (1, 4, 4, "12.50"),
        ],
        *[(1, 5, 5, "6.25"), (1, 6, 5, "6.25"), (2, 7, 1, None)],
    ]
    top_colors = products.leading_product_attributes(spark, source).where(
        "category = 'Color'"
    )
    assert sorted_values(top_colors, "place id") == [(n, n) for n in range(1, 6)]


def test_best_sellers_rank_unsold_products_above_net_returns(spark, tables):
    source = tables(
        skus=make_rows("sku_id", *range(1, 13)),
        receipts=make_rows("sale_id sale_date", (1, ago(9)), (2, ago(3))),
        receipt_lines=make_rows(
            "sale_id sku_id quantity",
            (1, 12, 1),
            (2, 12, 2),
            (9, 12, -1),
            (9, 11, 2),
            (1, 1, -1),
        ),
    )
    best_sellers = products.best_selling_products(spark, source)
    assert values(best_sellers, "sku_id") == [11, 12, *range(2, 10)]
    assert values(best_sellers)[:3] == [
        (1, 11, None, "x", "5.0", 2, 1, "2.0000", None, None),
        (2, 12, None, "x", "5.0", 2, 3, "0.6667", ago(9), ago(3)),
        (3, 2, None, "x", "5.0", 0, 0, "0.0000", None, None),
    ]


def test_tied_metrics_get_equal_rfm_scores(spark, tables):
    sale_rows = [
        (1, ago(0), 5),
        (1, ago(9), 5),
        (2, ago(0), 10),
        (3, ago(7), None),
        (4, ago(8), -1),
    ]
    source = tables(
        shoppers=make_rows("customer_id", *range(1, 6)),
        **sales(
            "customer_id sale_date total", *sale_rows, (5, ago(-1), 9), (99, ago(0), 9)
        ),
    )
    assert sorted_values(customers.customer_rfm_scores(spark, source)) == [
        (1, 0, 2, "10.00", 3, 4, 3),
        (2, 0, 1, "10.00", 3, 1, 3),
        (3, 7, 1, "0.00", 2, 1, 2),
        (4, 8, 1, "-1.00", 1, 1, 1),
    ]


def test_cohort_retention_includes_inactive_months(spark, tables):
    sale_rows = [(1, "2025-12-31", 4), (1, "2025-10-31", 1), (1, "2025-12-01", None)]
    sale_rows += [
        (2, "2025-10-01", 2),
        (2, "2026-01-01", 9),
        (3, "2025-12-05", None),
        (9, ago(400), 1),
    ]
    source = tables(
        shoppers=make_rows("customer_id", 1, 2, 3),
        **sales("customer_id sale_date total", *sale_rows),
    )
    assert sorted_values(customers.customer_cohort_retention(spark, source)) == [
        ("2025-10-01", 0, 2, 2, "3.00", 1.0),
        ("2025-10-01", 1, 2, 0, "0.00", 0.0),
        ("2025-10-01", 2, 2, 1, "4.00", 0.5),
        ("2025-12-01", 0, 1, 1, "0.00", 1.0),
    ]


def test_order_history_adds_version_only_on_status_change(spark, tables):
    first_ts = "2026-01-01 10:00:00.900000"
    second_ts = "2026-01-01 10:01:00"
    updates = [
        (1, "pendiente", second_ts),
        (2, "CONFIRMADO", first_ts),
        (2, "CONFIRMADO", first_ts),
    ]
    updates += [
        (3, "Recibido ", first_ts),
        (5, "Pendiente", first_ts),
        (4, "Recibido", second_ts),
    ]
    source = tables(
        purchase_orders=make_rows(
            "order_id status", (1, "PENDIENTE"), (2, "Cancelado")
        ),
        row_updates=[
            row | {"order_id": 1}
            for row in make_rows("seq new_status changed_at", *updates)
        ],
    )
    assert sorted_values(order_status_history(spark, source)) == [
        (1, 0, "PENDIENTE", None, first_ts, None),
        (1, 1, "Confirmado", first_ts, second_ts, 59),
        (1, 2, "Recibido", second_ts, first_ts, -59),
        (1, 3, "Pendiente", first_ts, None, None),
        (2, 0, "Cancelado", None, None, None),
    ]


def test_unique_keys_ignore_case_and_accents_but_not_spaces(spark, tables):
    source = tables(
        shoppers=make_rows(
            "customer_id email", (3, "ñé"), (1, "NÉ"), (2, "ne"), (4, "ne ")
        ),
        sellers=make_rows("seller_id email", (1, ""), (2, ""), (3, "ne")),
        branch_stock=make_rows(STOCK_COLUMNS, (1, 1, 11, 0), (2, 11, 1, 0)),
    )
    assert sorted_values(integrity.check_unique_keys(spark, source)) == [
        *[("sellers", n, 1, 2) for n in (1, 2)],
        *[("shoppers", n, 1, 3) for n in (1, 2, 3)],
    ]


def test_reconciliation_reports_first_failed_check_per_sale(spark, tables):
    source = tables(
        receipts=make_rows("sale_id total", (1, 3), (2, "3.01"), (3, None), (4, None)),
        receipt_lines=make_rows(
            "sale_id subtotal", (1, 5), (1, -2), (2, 3), (3, 1), (5, 2)
        ),
    )
    assert sorted_values(integrity.reconcile_sale_totals(spark, source)) == [
        (2, "mismatch", "3.01", 1, "3.00", "0.01"),
        (3, "null_total", None, 1, "1.00", None),
        (4, "no_lines", None, 0, None, None),
        (5, "no_receipt", None, 1, "2.00", None),
    ]


def test_stock_report_is_sorted(at_scale, tables):
    rows = [(1, 2, 1, 9), (5, 1, 1, 3), (2, 1, 1, -1), (4, 1, 1, 3), (3, 1, 1, 10)]
    report = stock_report(
        at_scale, tables(branch_stock=make_rows(STOCK_COLUMNS, *rows))
    )
    assert values(report, "stock_id") == [3, 4, 5, 2, 1]
