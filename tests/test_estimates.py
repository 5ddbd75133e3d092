"""Compare sketch estimates with exact results on tables large enough to force approximation."""

import numpy as np
import pytest

from horma.jobs.buyers import approx_distinct_buyers
from horma.plans import estimates
from horma.plans.facts import branch_receipts
from horma.plans.sales import branch_sales_rollup
from tests.support import values


@pytest.fixture(scope="module")
def busy_chain(spark):
    """Skewed data: a walk-in account, a late hot SKU, and a branch with no shared customers."""
    sales_df = spark.range(300_000, numPartitions=7)
    return {
        "sellers": spark.range(4).selectExpr("id AS seller_id", "id AS branch_id"),
        "receipts": sales_df.selectExpr(
            "id AS sale_id",
            "date_add(DATE '2024-11-01', int(id % 97)) AS sale_date",
            "if(id % 53 = 0, NULL, pmod(hash(id), 90000) / 7 - 50)::DECIMAL(10, 2) AS total",
            "CASE WHEN id % 5 = 3 THEN -id WHEN id % 3 = 0 THEN 1 ELSE pmod(hash(id), 99999) END"
            " AS customer_id",
            "id % 5 AS seller_id",
        ),
        "receipt_lines": sales_df.selectExpr(
            "id AS sale_id",
            "CASE WHEN id > 200000 THEN 0 WHEN id % 2 = 0 THEN -id"
            " ELSE bigint(sqrt(pmod(hash(id), 250000))) END AS sku_id",
            "1 AS quantity",
        ),
    }


def test_approx_distinct_buyers_within_tolerance(spark, busy_chain):
    columns = "branch_key period sales buyers"
    exact = {
        row[:3]: row[3]
        for row in values(branch_sales_rollup(spark, busy_chain), columns)
    }
    estimated = {
        row[:3]: row[3] for row in values(approx_distinct_buyers(spark, busy_chain))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_spend_quantiles_within_rank_tolerance(spark, busy_chain):
    sales_df = branch_receipts(busy_chain).dropna(subset=["total"])
    totals_df = sales_df.selectExpr(
        "branch_id", "year(sale_date) AS year", "double(total) AS total"
    )
    groups = totals_df.toArrow().to_pandas().groupby(["branch_id", "year"])["total"]
    estimated = estimates.approx_spend_quantiles(spark, busy_chain).collect()
    assert len(estimated) == 5 * groups.ngroups
    for branch, year, percentile, count, amount in estimated:
        group = groups.get_group((branch, year))
        assert count == len(group) and (group == float(amount)).any()
        assert (group < float(amount)).mean() <= percentile / 100 + 0.005
        assert (group <= float(amount)).mean() >= percentile / 100 - 0.005


def test_approx_best_sellers_finds_heavy_hitters_within_tolerance(spark, busy_chain):
    sku_ids = busy_chain["receipt_lines"].toArrow()["sku_id"].to_numpy()
    exact = dict(zip(*np.unique(sku_ids, return_counts=True)))
    estimated = values(estimates.approx_best_sellers(spark, busy_chain))
    assert {sku for sku, n in exact.items() if n >= 0.001 * len(sku_ids)} <= {
        row[0] for row in estimated
    }
    for sku, estimate, total_lines in estimated:
        assert total_lines == len(sku_ids)
        assert exact[sku] >= 0.0005 * total_lines
        assert abs(estimate - exact[sku]) <= 0.00025 * total_lines


def test_approx_branch_overlap_within_tolerance(spark, busy_chain):
    sales = (
        branch_receipts(busy_chain)
        .select("branch_id", "customer_id")
        .toArrow()
        .to_pandas()
    )
    buyers = sales.groupby("branch_id")["customer_id"].agg(set)
    estimated = values(estimates.approx_branch_overlap(spark, busy_chain))
    assert sorted(row[:2] for row in estimated) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 2),
        (1, 3),
        (2, 3),
    ]
    for a, b, approx_union, approx_intersection in estimated:
        exact_union = len(buyers[a] | buyers[b])
        assert abs(approx_union - exact_union) <= 0.03 * exact_union
        assert (
            abs(approx_intersection - len(buyers[a] & buyers[b])) <= 0.02 * exact_union
        )


@pytest.mark.parametrize(
    "query",
    [
        approx_distinct_buyers,
        estimates.approx_spend_quantiles,
        estimates.approx_best_sellers,
        estimates.approx_branch_overlap,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_chain, query):
    assert query(spark, empty_chain).collect() == []
