"""Tests for business report values and sort order, using hand-calculated cases."""

from datetime import date, timedelta

import pytest

from horma.functions.dates import CLOSING_DATE
from horma.functions.text import fold
from horma.plans import (
    customers,
    geography,
    inventory,
    margins,
    products,
    purchasing,
    sales,
    search,
)
from tests.support import executed_plan, make_rows, sorted_values, values


def days_ago(days: int) -> date:
    return CLOSING_DATE - timedelta(days=days)


def test_average_spend_excludes_customers_without_sales(spark, tables):
    source = tables(
        neighborhoods=make_rows("neighborhood_id", 1),
        shoppers=make_rows("customer_id", 1, 2, 3, 4, 5),
        receipts=make_rows(
            "sale_id customer_id total",
            (1, 1, 80),
            (2, 2, 200),
            (3, 3, 320),
            (4, 4, None),
        ),
    )
    result_df = customers.above_average_customers(spark, source)
    assert values(result_df, "customer_id total_spend") == [(3, "320.00")]


def test_cancellations_count_lines_and_scorecard_counts_orders(spark, tables):
    source = tables(
        purchase_orders=make_rows(
            "order_id status order_date",
            (1, "Cancelado", days_ago(180)),
            (2, "Recibido", days_ago(1)),
        ),
        purchase_lines=make_rows("order_id stock_id", (1, 1), (1, 2), (1, 3), (2, 1)),
    )
    metric_columns = "orders cancelled cancelled_pct"
    report_df = purchasing.supplier_cancellations(spark, source)
    assert values(report_df, f"{metric_columns} recent_units") == [(4, 3, "75.00%", 3)]
    assert values(
        purchasing.supplier_cancellations(spark, source, days=179), "recent_units"
    ) == [0]
    assert values(purchasing.supplier_scorecard(spark, source), metric_columns) == [
        (2, 1, "50.00")
    ]


def test_top_sellers_include_runner_up_matching_another_months_maximum(spark, tables):
    source = tables(
        sellers=make_rows("seller_id", 1, 2),
        receipts=make_rows(
            "sale_id seller_id sale_date total",
            (1, 1, "2025-01-05", 100),
            (2, 2, "2025-01-06", 50),
            (3, 1, "2025-02-01", 50),
        ),
    )
    top_sellers_df = sales.monthly_top_sellers(spark, source)
    assert values(top_sellers_df, "month seller_id") == [
        ("Jan", 1),
        ("Jan", 2),
        ("Feb", 1),
    ]
    ranking_df = sales.seller_monthly_ranking(spark, source).orderBy(
        "month", "seller_id"
    )
    assert values(ranking_df, "chain_rank revenue_change") == [
        (1, None),
        (2, None),
        (1, "-50.00"),
    ]


def test_single_multi_pair_sale_is_not_a_repeat_purchase(spark, tables):
    source = tables(
        shoppers=make_rows("customer_id", 1),
        receipts=make_rows("sale_id", 1),
        receipt_lines=make_rows("quantity", 3),
    )
    assert values(customers.repeat_customer_rate(spark, source)) == [(0, 1, "0.0000")]
    multi_pair_df = customers.multi_pair_customer_rate(spark, source)
    assert sorted_values(multi_pair_df) == [
        ("2025", 1, 1, "100.0000"),
        ("all", 1, 1, "100.0000"),
    ]


def test_dead_stock_lists_sku_once_per_stock_row_meeting_threshold(spark, tables):
    source = tables(
        shoe_models=make_rows("name", "Bota"),
        skus=make_rows("sku_id color", (1, "Café"), (2, "Azul"), (3, "Rojo")),
        branch_stock=make_rows(
            "stock_id sku_id quantity", (1, 1, 5), (2, 1, 5), (3, 2, 4), (4, 3, 5)
        ),
        receipts=make_rows("sale_id sale_date", (1, days_ago(180)), (2, days_ago(179))),
        receipt_lines=make_rows("sale_id sku_id", (1, 1), (2, 3)),
    )
    variant = '{"Talla":5.0,"Color":"Café"}'
    actual = values(inventory.dead_stock(spark, source), "model variants_json stock")
    assert actual == [("Bota", f"[{variant},{variant}]", 10)]


def test_branch_names_are_deduplicated_and_ordered_by_branch_id(spark, tables):
    source = tables(
        shoppers=make_rows("customer_id", 1),
        sellers=make_rows(
            "seller_id branch_id branch", (1, 1, "Sur"), (2, 2, "Norte"), (3, 3, "SÚR")
        ),
        receipts=make_rows("sale_id seller_id", (1, 3), (2, 2), (3, 1), (4, 1)),
    )
    result_df = customers.multi_branch_customers(spark, source)
    assert values(result_df, "branch_count branch_names") == [(3, "Sur; Norte")]


def test_churn_risk_starts_on_day_91(spark, tables):
    source = tables(
        shoppers=make_rows("customer_id", 1, 2, 3),
        receipts=make_rows(
            "sale_id customer_id sale_date", (1, 1, days_ago(90)), (2, 2, days_ago(91))
        ),
    )
    at_risk_df = customers.churn_risk_customers(spark, source)
    assert values(at_risk_df, "customer_id days_since") == [(2, 91)]


def test_overstock_risk_uses_rounded_ratio(spark, tables):
    source = tables(
        skus=make_rows("sku_id size_id size", (1, 1, 2), (2, 2, 3), (3, 3, 4)),
        branch_stock=make_rows(
            "stock_id sku_id quantity", (1, 1, 11), (2, 2, 5004), (3, 3, 3)
        ),
        receipt_lines=make_rows("sku_id quantity", (1, 2), (2, 1000)),
    )
    assert values(inventory.overstock_by_size(spark, source), "size ratio risk") == [
        ("2.0", "5.50", "ALTO RIESGO"),
        ("3.0", "5.00", "BAJO RIESGO"),
        (None, None, "SIN DATOS"),
    ]
    labeled_df = inventory.overstock_by_size(spark, source, label_unsold=True)
    assert values(labeled_df, "size") == ["2.0", "3.0", "4.0"]


def test_top_attributes_are_ranked_lexicographically_with_separator_rows(spark, tables):
    source = tables(
        shoe_models=make_rows("model_id name", (1, "Bota"), (2, "Tenis")),
        skus=make_rows("sku_id model_id", (1, 1), (2, 2)),
        receipt_lines=make_rows("sku_id quantity", (1, 102), (2, 95), (99, 803)),
    )
    assert values(products.top_product_attributes(spark, source)) == [
        (1, "Modelo", "2", "Tenis", "95", "9.50%"),
        (2, "Modelo", "1", "Bota", "102", "10.20%"),
        (3, "", "", "", "", ""),
        (4, "Talla", "1", "5.0", "197", "19.70%"),
        (5, "", "", "", "", ""),
        (6, "Color", "1", "x", "197", "19.70%"),
    ]
    by_units_df = products.top_product_attributes(spark, source, top=1, by_units=True)
    assert values(by_units_df, "name") == ["Bota", "", "5.0", "", "x"]


def test_zero_cost_purchase_has_null_markup_that_sorts_lowest(spark, tables):
    source = tables(
        shoe_models=make_rows("list_price", 150),
        skus=make_rows("sku_id", 1),
        branch_stock=make_rows("stock_id", 1),
        receipt_lines=make_rows("sku_id", 1),
        purchase_lines=make_rows("order_id unit_cost", (1, 100), (2, 0), (3, 450)),
    )
    ascending_markups = [None, "-66.666667", "50.000000"]
    assert (
        values(margins.lowest_markup(spark, source), "markup_pct") == ascending_markups
    )
    assert (
        values(margins.highest_markup(spark, source), "markup_pct")
        == ascending_markups[::-1]
    )


def test_municipality_shares_use_fractions_and_coverage_uses_percentages(spark, tables):
    source = tables(
        neighborhoods=make_rows(
            "neighborhood_id municipality_code state_code",
            (1, "09002", "09"),
            (2, "09010", "09"),
        ),
        shoppers=make_rows(
            "customer_id neighborhood_id", (1, 1), (2, 2), (3, 2), (4, 2)
        ),
        sellers=make_rows("branch_neighborhood_id", 2),
    )
    assert values(geography.customers_by_municipality(spark, source), "share") == [
        "0.75%",
        "0.25%",
    ]
    assert values(geography.customers_outside_branch_areas(spark, source), "share") == [
        "1.00%"
    ]
    coverage_df = geography.branch_area_coverage(spark, source)
    assert sorted_values(coverage_df, "state_pct unserved_pct") == [
        ("25.00", "100.00"),
        ("75.00", None),
    ]


def test_product_stats_view_includes_unsold_skus(spark, tables):
    products.register_product_stats(spark, tables(skus=make_rows("sku_id", 1)))
    stats_df = spark.sql("SELECT * FROM product_sales_stats")
    assert values(stats_df) == [(1, None, "x", "5.0", 0, 0, "0.0000", None, None)]


def test_stock_search_is_consistent_between_python_and_sql(spark, tables):
    source = tables(
        shoe_models=make_rows("name", "Botín A\\B"),
        skus=make_rows("color size", ("Café", "12.5")),
        branch_stock=make_rows("quantity", 0),
    )
    hits = [("", "", ""), ("BOTIN", "cafe", "2"), ("b%n a\\", "c_fé", ".5")]
    misses = [
        (None, "", ""),
        ("", "cafe ", ""),
        ("", "", "3"),
        ("", "caf__", ""),
        ("'; --", "", ""),
    ]
    result_df = search.search_stock(spark, source, searches=hits + misses)
    assert values(result_df, "search_no") == [1, 2, 3]
    for search_args in hits + misses:
        sql_result_df = spark.sql(
            "SELECT quantity FROM search_stock(?, ?, ?)", args=list(search_args)
        )
        assert values(sql_result_df) == ([0] if search_args in hits else [])


def test_sql_address_lookup_returns_formatted_addresses(spark, tables):
    source = tables(
        neighborhoods=make_rows(
            "name postal_code municipality state", ("Alba", "01000", "Río", "Sur")
        ),
        shoppers=make_rows(
            "customer_id street ext_no int_no",
            (1, "Sol", "9", "4"),
            (2, "Sol", "9", ""),
            (3, "", "", None),
        ),
    )
    geography.register_address_lookup(spark, source)
    assert values(
        spark.sql("SELECT customer_address(id) FROM range(1, 5) ORDER BY id")
    ) == [
        "Sol 9 Int.4, Alba, CP 01000, Río, Sur",
        "Sol 9, Alba, CP 01000, Río, Sur",
        " , Alba, CP 01000, Río, Sur",
        None,
    ]


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (customers.above_average_customers, "total_spend", True),
        (customers.multi_branch_customers, "branch_count", True),
        (customers.churn_risk_customers, "days_since", True),
        (purchasing.supplier_cancellations, "cancelled_pct", False),
        (geography.customers_by_municipality, "share", True),
    ],
)
def test_reports_are_sorted(at_scale, small_chain, report, column, descending):
    actual = [row[column] for row in report(at_scale, small_chain).collect()]
    assert len(set(actual)) > 1
    assert actual == sorted(actual, reverse=descending)


def test_search_result_order_is_accent_insensitive(spark, awkward_chain):
    result_df = search.search_stock(spark, awkward_chain)
    sort_keys = result_df.select(
        "search_no", fold("model"), fold("color"), "size"
    ).collect()
    assert len(set(sort_keys)) > 5
    assert sort_keys == sorted(sort_keys)


def test_order_id_filter_is_pushed_down_to_both_scans(spark, awkward_chain):
    filtered_df = purchasing.purchase_order_stock(spark, awkward_chain, order_id=1)
    all_rows = sorted_values(purchasing.purchase_order_stock(spark, awkward_chain))
    assert executed_plan(filtered_df).count("EqualTo(order_id,1)") == 2
    assert sorted_values(filtered_df) == [row for row in all_rows if row[0] == 1]


def test_scans_push_down_date_filters_and_prune_columns(spark, small_chain):
    top_sellers_plan = executed_plan(sales.monthly_top_sellers(spark, small_chain))
    assert "GreaterThanOrEqual(sale_date,2025-01-01)" in top_sellers_plan
    assert "sale_time" not in top_sellers_plan
    dead_stock_plan = executed_plan(inventory.dead_stock(spark, small_chain))
    assert f"GreaterThan(sale_date,{days_ago(180)})" in dead_stock_plan
    assert "description" not in dead_stock_plan
