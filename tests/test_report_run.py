from datetime import date

import pytest

from horma.functions.dates import CLOSING_DATE
from horma.jobs import reporting
from horma.plans import margins
from horma.sources.retail import RETAIL, open_tables
from tests.support import assert_matches_reference_sql, make_rows, values


def test_interrupted_run_is_not_published_and_can_resume(
    spark, small_chain, output, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(margins, "lowest_markup", raise_interrupted)
        reporting.business_report_run(spark, small_chain, output)
    with pytest.raises(LookupError):
        reporting.published_reports(spark, output, CLOSING_DATE)

    monkeypatch.setattr(margins, "highest_markup", raise_interrupted)
    counts_df = reporting.business_report_run(spark, small_chain, output)

    assert_matches_reference_sql(counts_df, "business_report_run", small_chain)
    for name, report_df in reporting.published_reports(
        spark, output, CLOSING_DATE
    ).items():
        assert_matches_reference_sql(report_df, name, small_chain)


def test_changed_input_starts_a_new_run_dated_today(spark, tables, output, monkeypatch):
    reports = {"shoppers": lambda _, db: db["shoppers"]}
    monkeypatch.setattr(reporting, "business_reports", lambda _: reports)
    start_date = date.today()
    reporting.publish_reports(
        spark, tables(shoppers=make_rows("customer_id", 1)), output
    )
    counts_df = reporting.publish_reports(
        spark, tables(shoppers=make_rows("customer_id", 1, 2)), output
    )
    assert values(counts_df, "report row_count") == [("shoppers", 2)]
    assert start_date <= counts_df.first()["as_of"] <= date.today()


def test_input_schemas_are_validated_before_any_write(spark, small_chain, tmp_path):
    db = {
        name: open_tables(spark, small_chain)[name]
        for name in RETAIL
        if name != "sellers"
    }
    db["skus"] = db["skus"].drop("color")
    db["receipts"] = db["receipts"].withColumn(
        "total", db["receipts"]["total"].cast("double")
    )
    with pytest.raises(
        ValueError, match=r"(?s)sellers: .*skus\.color.*receipts\.total.*double"
    ):
        reporting.business_report_run(spark, db, tmp_path)
    assert not list(tmp_path.iterdir())
