"""Build the thirteen business reports from one snapshot of the tables and publish them as a set."""

import os
from collections import ChainMap
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from horma.functions.dates import CLOSING_DATE
from horma.jobs.restore import restore_lines
from horma.operators.rows import literal_rows, union_by_name
from horma.plans import (
    customers,
    geography,
    inventory,
    margins,
    products,
    purchasing,
    sales,
)
from horma.runtime import run_concurrently, settle
from horma.sources.dump_files import read_dump
from horma.sources.dump_views import to_retail_tables, filter_for_report
from horma.sources.retail import (
    RETAIL,
    Source,
    Tables,
    fingerprint,
    open_tables,
    find_schema_errors,
)
from horma.sources.store import Output, TableStore
from horma.sources.text_files import folder_fingerprint, unpack_landing_files

Report = Callable[[SparkSession, Source], DataFrame]


def business_reports(as_of: date) -> dict[str, Report]:
    """Return the report functions by name, with their date arguments bound to `as_of`."""
    return {
        "above_average_customers": customers.above_average_customers,
        "supplier_cancellations": partial(
            purchasing.supplier_cancellations, as_of=as_of
        ),
        "monthly_top_sellers": partial(sales.monthly_top_sellers, year=as_of.year),
        "repeat_customer_rate": customers.repeat_customer_rate,
        "dead_stock": partial(inventory.dead_stock, as_of=as_of),
        "multi_branch_customers": customers.multi_branch_customers,
        "churn_risk_customers": partial(customers.churn_risk_customers, as_of=as_of),
        "overstock_by_size": inventory.overstock_by_size,
        "top_product_attributes": products.top_product_attributes,
        "highest_markup": margins.highest_markup,
        "lowest_markup": margins.lowest_markup,
        "customers_by_municipality": geography.customers_by_municipality,
        "customers_outside_branch_areas": geography.customers_outside_branch_areas,
    }


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Publish all business reports for `as_of` (default: today) and return their row counts.

    Each run writes to its own folder, named after the date and the input files' fingerprint. A rerun
    on the same input skips finished reports; changed input starts a new run, so snapshots are never
    mixed. Only complete runs are registered in `output`, where `published_reports` looks them up.
    """
    as_of = as_of or date.today()
    db = open_tables(spark, source)
    if schema_errors := find_schema_errors(spark, db, RETAIL):
        raise ValueError(
            "The input tables aren't as declared:\n" + "\n".join(schema_errors)
        )

    run_store = _complete_run(
        TableStore(spark, output), as_of, fingerprint(db, RETAIL), lambda _: db
    )
    report_rows = [
        run_store[name].select(lit(name).alias("report"), lit(1).alias("row"))
        for name in run_store
    ]
    return (
        union_by_name(
            [literal_rows(spark, "report", run_store), union_by_name(report_rows)]
        )
        .groupBy("report")
        .agg(lit(as_of).alias("as_of"), count("row").alias("row_count"))
    )


def published_reports(spark: SparkSession, output: Output, as_of: date) -> TableStore:
    """Return the reports of the latest complete run for `as_of`, keyed by name."""
    run_index = TableStore(spark, output)
    if str(as_of) not in run_index.notes:
        raise LookupError(
            f"{run_index.folder.path} holds no complete report run for {as_of}"
        )
    return TableStore(spark, (run_index.folder / run_index.notes[str(as_of)]).path)


def business_report_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Publish all business reports as of the close of the business year."""
    return publish_reports(spark, source, output, as_of=as_of)


def publish_dump_reports(
    spark: SparkSession,
    folder: str | os.PathLike,
    output: Output = None,
    as_of: date | None = None,
) -> TableStore:
    """Restore a folder of dump files and publish all business reports for `as_of` (default: today).

    The restored tables and their `quarantine` are kept in a subfolder of `output` named after the
    files' fingerprint. As with `publish_reports`, a rerun skips completed work.
    """
    input_fingerprint = folder_fingerprint(spark, folder)
    return _run_dump_reports(
        TableStore(spark, output),
        as_of or date.today(),
        input_fingerprint,
        lambda: folder,
    )


def dump_report_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Publish all business reports on the landed dump and return their rows as string arrays."""
    db = open_tables(spark, source)
    input_fingerprint = fingerprint(db, ["landing_files"])
    run_store = _run_dump_reports(
        TableStore(spark, output),
        as_of,
        input_fingerprint,
        lambda: unpack_landing_files(db, "dump"),
    )

    def stringify_report(name: str) -> DataFrame:
        df = run_store[name].drop("variants", "variants_json")
        cells = array([col(column).cast("string") for column in df.columns])
        return df.select(lit(name).alias("report"), cells.alias("cells"))

    return union_by_name(map(stringify_report, run_store))


def _run_dump_reports(
    run_index: TableStore,
    as_of: date,
    state: str,
    folder: Callable[[], str | os.PathLike],
) -> TableStore:
    restored_store = TableStore(
        run_index.spark, (run_index.folder / f"restored-{state}").path
    )
    if not restored_store.version:
        restore_lines(read_dump(run_index.spark, folder()), restored_store)
    retail_tables = to_retail_tables(restored_store)
    return _complete_run(
        run_index, as_of, state, lambda report: filter_for_report(report, retail_tables)
    )


def _complete_run(
    run_index: TableStore, as_of: date, state: str, get_inputs: Callable[[str], Tables]
) -> TableStore:
    """Write any missing reports for this date and fingerprint (`state`), then register the run."""
    spark = run_index.spark
    run_name = f"{as_of}-{state}"
    run_store = TableStore(spark, (run_index.folder / run_name).path)
    reports = business_reports(as_of)
    pending_reports = [name for name in reports if name not in run_store]
    shared_inputs = {}
    if {"highest_markup", "lowest_markup"} <= set(pending_reports):
        candidates = margins.markup_candidates(get_inputs("highest_markup"))
        shared_inputs[margins.MARKUP_CANDIDATES] = settle(candidates)

    def write_report(name: str, report: Report) -> None:
        run_store.replace(
            {name: report(spark, ChainMap(shared_inputs, get_inputs(name)))}
        )

    run_concurrently(
        spark,
        {name: partial(write_report, name, reports[name]) for name in pending_reports},
    )
    if run_index.notes.get(str(as_of)) != run_name:
        run_index.publish({}, **{str(as_of): run_name})
    return run_store
