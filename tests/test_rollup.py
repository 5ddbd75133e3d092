"""Tests for exact distinct buyer counts at every branch and date level of the sales rollup."""

import re

from horma.plans.sales import branch_sales_rollup
from tests.support import assert_matches_reference_sql, executed_plan, make_rows


def test_rollup_counts_distinct_buyers_without_expanding_receipts_per_level(
    at_scale, tables
):
    sale_dates = ["2024-01-05", "2024-12-31", "2025-01-01", "2025-01-20", "2025-12-01"]
    sales = [(n, n % 11, n % 4, sale_dates[n % 5]) for n in range(90)]
    source = tables(
        receipts=make_rows("sale_id customer_id seller_id sale_date", *sales),
        receipt_lines=make_rows("sale_id sku_id", (1, 1), (1, 2), (2, 1)),
        sellers=make_rows("seller_id branch_id", (0, 1), (1, 1), (2, 2)),
    )
    rollup_df = branch_sales_rollup(at_scale, source)
    assert not re.search(r"Expand .*customer_id", executed_plan(rollup_df))
    assert_matches_reference_sql(rollup_df, "branch_sales_rollup", source)
