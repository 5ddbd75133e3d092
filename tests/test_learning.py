"""Evaluate predictions against simple baselines on held-out data and check for data leakage."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from horma.learning.cancellations import cancellation_risk
from horma.learning.churn import churn_prediction
from horma.learning.forecast import QUARTER_END, demand_forecast, forecast_units
from horma.learning.recommendations import get_top_unowned_models, model_recommendations
from horma.learning.segments import RFM_FEATURES, customer_segments
from horma.sources.retail import open_tables
from horma.sources.store import TableStore
from tests.support import (
    assert_matches_reference_sql,
    before_storing,
    make_df,
    make_rows,
    run_sql,
    sorted_values,
    values,
)

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, model_id, sale_date > DATE '2025-09-30' AS later
    FROM receipt_lines JOIN receipts USING (sale_id) JOIN skus USING (sku_id)
    JOIN shoppers USING (customer_id)
    WHERE quantity > 0 AND sale_date <= DATE '2025-12-31'
"""


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def quality(spark, output) -> pd.DataFrame:
    return local(TableStore(spark, output)["quality"]).set_index("predictor")


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_auc_is_comparable_to_recency_and_mse_beats_constant(
    spark, medium_chain, output
):
    result = local(churn_prediction(spark, medium_chain, output))
    result = result.set_index("customer_id").sort_index()
    expected = (
        run_sql(
            medium_chain,
            """
        SELECT customer_id, min(age) FILTER (age >= 0) AS recency,
               NOT bool_or(age BETWEEN -90 AND -1) AS churned
        FROM (SELECT *, DATE '2025-10-02' - sale_date AS age FROM receipts)
        JOIN shoppers USING (customer_id) GROUP BY 1 HAVING recency >= 0 ORDER BY 1
        """,
        )
        .to_pandas()
        .set_index("customer_id")
    )
    assert result["churned"].equals(expected["churned"])
    auc, baseline_auc = (
        roc_area(scores, expected["churned"])
        for scores in (result["probability"], expected["recency"])
    )
    mse = ((result["probability"] - result["churned"]) ** 2).mean()
    assert auc >= baseline_auc - 0.03
    assert mse < result["churned"].var(ddof=0)

    metrics = quality(spark, output)
    assert metrics.loc["probability", "roc_area"] == pytest.approx(auc, abs=1e-3)
    assert metrics.loc["by_recency", "roc_area"] == pytest.approx(
        baseline_auc, abs=1e-3
    )
    assert metrics.loc["probability", "mean_squared_error"] == pytest.approx(mse)


def test_cancellation_risk_auc_is_comparable_to_supplier_baseline(
    spark, medium_chain, output
):
    result = (
        local(cancellation_risk(spark, medium_chain, output))
        .set_index("order_id")
        .sort_index()
    )
    orders = run_sql(medium_chain, "FROM purchase_orders").to_pandas()
    orders = orders.set_index("order_id").sort_index()
    orders["outcome"] = orders["status"].map({"Cancelado": 1.0, "Recibido": 0.0})
    is_train = orders["order_date"].astype(str) < "2025-07-01"
    assert list(result.index) == list(orders[~is_train].index)

    train = orders[is_train].dropna()
    holdout = orders[~is_train].dropna()
    overall_rate = train["outcome"].mean()
    supplier_rates = train.groupby("supplier_id")["outcome"].mean()
    supplier_baseline = holdout["supplier_id"].map(supplier_rates).fillna(overall_rate)
    predicted = result["probability"][holdout.index]
    cancelled = holdout["outcome"] == 1
    assert list(result["cancelled"].dropna()) == list(cancelled)
    assert ((predicted - cancelled) ** 2).mean() < (
        (overall_rate - cancelled) ** 2
    ).mean()
    assert (
        roc_area(predicted, cancelled) >= roc_area(supplier_baseline, cancelled) - 0.05
    )
    assert set(quality(spark, output).index) == {
        "probability",
        "supplier_rate",
        "overall_rate",
    }


def test_forecast_beats_last_quarter_baseline(spark, medium_chain, output):
    result = local(demand_forecast(spark, medium_chain, output)).sort_values(
        ["model_id", "month"]
    )
    expected = run_sql(
        medium_chain,
        """
        SELECT sum(if(year(sale_date) = 2025 AND month(sale_date) = n, quantity, 0))::INT AS sold,
               sum(if(sale_date BETWEEN '2025-07-01' AND '2025-09-30', quantity, 0)) / 3 AS repeated
        FROM receipt_lines JOIN receipts USING (sale_id) JOIN skus USING (sku_id),
             range(10, 13) AS months (n)
        WHERE quantity > 0
        GROUP BY model_id, n HAVING min(sale_date) <= '2025-09-30' ORDER BY model_id, n
        """,
    ).to_pandas()
    assert list(result["actual_units"]) == list(expected["sold"])
    error = (result["forecast_units"] - result["actual_units"]).abs().sum()
    baseline_error = (expected["repeated"] - expected["sold"]).abs().sum()
    assert error < 0.85 * baseline_error
    metrics = quality(spark, output)["absolute_error"].to_dict()
    assert metrics == pytest.approx(
        {"forecast_units": error, "last_quarter_mean": baseline_error}
    )


@pytest.mark.parametrize("chain", ["medium_chain", "awkward_chain"])
def test_segment_inertia_is_no_worse_than_frequency_quintiles(
    spark, request, chain, output
):
    source_dir = request.getfixturevalue(chain)
    result_df = customer_segments(spark, source_dir, output)
    assert_matches_reference_sql(result_df.drop("segment"), "buying_habits", source_dir)
    result = local(result_df).sort_values(["frequency", "customer_id"])
    log_rfm = np.log1p(result[RFM_FEATURES].astype(float).clip(lower=0)).to_numpy()
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = result["segment"].to_numpy()
    assert set(labels) == set(range(5))

    centers = np.array([points[labels == n].mean(0) for n in range(5)])
    distances = ((points[:, None] - centers) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.97
    baseline_inertia = sum(
        ((bucket - bucket.mean(0)) ** 2).sum() for bucket in np.array_split(points, 5)
    )
    assert ((points - centers[labels]) ** 2).sum() <= baseline_inertia
    stored_segments = local(TableStore(spark, output)["segments"]).sort_values(
        "segment"
    )
    assert list(stored_segments["customers"]) == list(np.bincount(labels))
    assert stored_segments.filter(like="_center").to_numpy() == pytest.approx(centers)


def test_five_distinct_points_among_duplicates_fill_all_segments(spark, tables):
    totals = [10] * 400 + [11, 12, 13, 90_000]
    source = tables(
        shoppers=make_rows("customer_id", *range(len(totals))),
        receipts=make_rows(
            "sale_id customer_id total", *[(n, n, t) for n, t in enumerate(totals)]
        ),
    )
    sizes = Counter(values(customer_segments(spark, source), "segment"))
    assert sorted(sizes.values()) == [1, 1, 1, 1, 400]


@pytest.mark.parametrize("chain", ["medium_chain", "awkward_chain"])
def test_recommendations_are_unowned_complete_and_beat_popularity(
    spark, request, chain
):
    source_dir = request.getfixturevalue(chain)
    result = local(model_recommendations(spark, source_dir)).sort_values("position")
    purchases = run_sql(source_dir, PURCHASES_SQL).to_pandas()
    train = purchases[~purchases["later"]]
    holdout = purchases[purchases["later"]]
    owned, bought_later = (
        df.groupby("customer_id")["model_id"].agg(set) for df in (train, holdout)
    )
    buyer_counts = Counter(train["model_id"])
    by_popularity = sorted(
        buyer_counts, key=lambda model: (-buyer_counts[model], model)
    )
    by_customer = result.groupby("customer_id").agg(list)
    assert set(by_customer.index) == {
        customer for customer, models in owned.items() if models != set(buyer_counts)
    }

    n_evaluated = hits = baseline_hits = 0
    for customer, (positions, models, scores) in by_customer.iterrows():
        candidates = [model for model in by_popularity if model not in owned[customer]]
        assert positions == list(range(1, len(candidates[:10]) + 1))
        assert len(set(models) & set(candidates)) == len(models)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        relevant = bought_later.get(customer, set())
        n_evaluated += bool(relevant & set(candidates))
        hits += bool(relevant & set(models))
        baseline_hits += bool(relevant & set(candidates[:10]))
    assert hits > 1.2 * baseline_hits or n_evaluated < 300


@pytest.mark.parametrize(
    ("query", "cutoff", "columns"),
    [
        (churn_prediction, "2025-10-02", ["customer_id", "probability"]),
        (demand_forecast, "2025-09-30", ["model_id", "month", "forecast_units"]),
        (cancellation_risk, "2025-06-30", ["order_id", "probability"]),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, awkward_chain, query, cutoff, columns
):
    db = dict(open_tables(spark, awkward_chain))
    masked_status = when(col("order_date") <= cutoff, col("status")).otherwise(
        "Cancelado"
    )
    masked_db = db | {
        "receipts": db["receipts"].where(col("sale_date") <= cutoff),
        "purchase_orders": db["purchase_orders"].withColumn("status", masked_status),
    }
    full_result, masked_result = (
        local(query(spark, source).select(columns).orderBy(columns))
        for source in (db, masked_db)
    )
    assert full_result[columns[-1]].between(0, 1e6).all()
    pd.testing.assert_frame_equal(full_result, masked_result, atol=1e-9)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (churn_prediction, 1),
        (cancellation_risk, 1),
        (demand_forecast, 3),
        (customer_segments, 1),
        (model_recommendations, 0),
    ],
)
def test_handles_empty_or_minimal_training_data(
    spark, empty_chain, tables, query, rows
):
    assert query(spark, empty_chain).collect() == []
    one_row_tables = {
        name: [{}] for name in ("shoppers", "skus", "receipt_lines", "purchase_orders")
    }
    result = local(
        query(
            spark,
            tables(receipts=make_rows("sale_date", "2025-09-30"), **one_row_tables),
        )
    )
    assert len(result) == rows
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


def test_forecast_trains_on_all_years(spark):
    def forecast_december(early_december_units: int) -> float:
        sales_df = spark.range(72).selectExpr(
            "1L AS model_id",
            "add_months(DATE '2019-10-01', int(id)) AS month",
            f"if(id % 12 = 2 AND id < 36, {early_december_units}, 10) AS units",
        )
        return dict(
            values(forecast_units(sales_df, QUARTER_END), "month forecast_units")
        )["2025-12-01"]

    assert forecast_december(10) == pytest.approx(10, rel=0.05)
    assert forecast_december(500) > 50


def test_shopper_who_owns_most_models_gets_full_recommendation_list(spark):
    owned_counts = {1: 2, 2: 45, 3: 280, 4: 297}
    shoppers_df = make_df(
        spark, "customer_id int, owns long", *owned_counts.items()
    ).withColumn("taste", lit(0))
    rankings_df = spark.range(1, 301).selectExpr(
        "0 AS taste", "id AS place", "id AS model_id", "-id AS score"
    )
    owned_df = shoppers_df.selectExpr(
        "customer_id", "explode(sequence(1, owns)) AS model_id"
    )
    result_df = get_top_unowned_models(shoppers_df, rankings_df, owned_df, 10)
    assert sorted_values(result_df, "customer_id position model_id") == [
        (shopper, position, count + position)
        for shopper, count in owned_counts.items()
        for position in range(1, min(10, 300 - count) + 1)
    ]


def test_purchases_are_not_reshuffled_on_each_iteration(at_scale, tables, capsys):
    sales = [(n, n, QUARTER_END) for n in range(12)]
    source = tables(
        shoppers=make_rows("customer_id", *range(12)),
        receipts=make_rows("sale_id customer_id sale_date", *sales),
        receipt_lines=make_rows("sale_id sku_id", *[(n, n % 4) for n in range(12)]),
        skus=make_rows("sku_id model_id", *[(n, n) for n in range(4)]),
    )

    def explain_counts(df) -> None:
        if {"model_id", "taste_0"} <= set(df.columns):
            df.explain("formatted")

    with before_storing(explain_counts):
        result_df = model_recommendations(at_scale, source)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert len(shuffle_inputs) > 1 and not [
        columns for columns in shuffle_inputs if "customer_id" in columns
    ]
    assert sorted_values(result_df, "customer_id model_id") == [
        (n, model) for n in range(12) for model in range(4) if model != n % 4
    ]
