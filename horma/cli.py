"""Command-line interface: `python -m horma COMMAND ...`."""

import argparse
import inspect
import typing
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from horma.catalog import queries
from horma.jobs import backup, corrections, edits
from horma.jobs.census import load_census
from horma.jobs.customer_import import import_into_dump
from horma.jobs.history import StockHistory
from horma.jobs.ledger import AUDIT_LOG_TABLE, ORDERS_TABLE, STOCK_TABLE, StockLedger
from horma.jobs.repair import repair_dump
from horma.jobs.reporting import publish_dump_reports
from horma.jobs.restore import append_orders, restore_dump
from horma.plans.bulk_search import run_bulk_search
from horma.plans.geography import register_address_lookup
from horma.plans.products import register_product_stats
from horma.plans.search import register_stock_search
from horma.runtime import build_session
from horma.sources.dump_schema import DUMP
from horma.sources.dump_views import to_retail_tables
from horma.sources.retail import RETAIL, ParquetTables
from horma.sources.schema import Tables
from horma.sources.store import TableStore
from horma.sources.text_files import read_lines
from horma.streaming import sales, stock
from horma.streaming.runner import TriggerConfig

_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_CORRECTION_TABLES = ("receipts", "lines", "deleted_receipts", "deleted_lines")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.command(build_session(), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def open_inputs(spark: SparkSession, folders: Sequence[str]) -> Tables:
    """Load tables from Parquet folders, job outputs or restored dumps. Later inputs take priority."""

    def load_tables(folder: str) -> Tables:
        store = TableStore(spark, folder)
        if not store.version:
            return ParquetTables(spark, folder)
        return (
            {**store, **to_retail_tables(store)} if set(DUMP) <= set(store) else store
        )

    sources = [load_tables(folder) for folder in reversed(folders)]
    return sources[0] if len(sources) == 1 else ChainMap(*sources)


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore a folder of SQL dump files as typed tables."""
    return restore_dump(spark, args.folder, args.output)


def _append_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a folder of new purchase orders to a restored database."""
    lines_df = read_lines(spark, args.folder)
    return append_orders(lines_df, TableStore(spark, args.output), args.by_counter)


def _import_customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import customer records into a database, restoring it first if it doesn't exist."""
    deletes_df = args.delete and spark.read.parquet(args.delete)
    records_df = spark.read.parquet(args.records)
    return import_into_dump(spark, args.folder, deletes_df, records_df, args.output)


def _backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Back up the retail tables to a single SQL dump file."""
    backup.write_backup(spark, open_inputs(spark, args.input), args.file)


def _restore_backup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the retail tables from a backup file and return their row counts."""
    return (
        backup.restore_backup(spark, args.file, args.output)
        .groupBy("table_name")
        .count()
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a bulk stock search from a table of requests."""
    return run_bulk_search(
        open_inputs(spark, args.input), spark.read.parquet(args.requests)
    )


def _correct_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply sales deletes and corrections to the product statistics, building them on first use."""
    store = TableStore(spark, args.output)
    corrections.summarize_sales(open_inputs(spark, args.input), store)
    paths = {table: getattr(args, table) for table in _CORRECTION_TABLES}
    batch_dfs = {
        table: spark.read.parquet(path) for table, path in paths.items() if path
    }
    corrections.apply_corrections(
        store, corrections.CorrectionBatch(args.label, **batch_dfs)
    )
    return store[corrections.STATS_TABLE].drop("days")


def _show_table_as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stock ledger table as of the end of a given day."""
    return StockHistory(spark, {}, args.folder).as_of(args.day)[args.table]


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the tables in an output folder into fewer files."""
    TableStore(spark, args.folder).compact()


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore a folder of SQL dump files, merging conflicting rows and quarantining orphans."""
    return repair_dump(spark, args.folder, args.output)


def _delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore a folder of SQL dump files, apply delete requests and show any blocking rows."""
    requests_df = _read_requests(spark, args.requests, edits.DELETE_REQUEST_SCHEMA)
    return edits.delete_from_dump(spark, args.folder, requests_df, args.output)[
        edits.BLOCKING_ROWS_TABLE
    ]


def _rekey(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore a folder of SQL dump files, apply id changes and show any rejected requests."""
    requests_df = _read_requests(spark, args.requests, edits.REKEY_REQUEST_SCHEMA)
    return edits.rekey_dump(spark, args.folder, requests_df, args.output)[
        edits.REJECTED_REQUESTS_TABLE
    ]


def _read_requests(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _report_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all business reports for a folder of SQL dump files."""
    print(publish_dump_reports(spark, args.folder, args.output, args.as_of).folder.path)


def _load_census(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of census files."""
    return load_census(spark, args.folder, args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables, product_sales_stats, search_stock() and customer_address()."""
    tables = open_inputs(spark, args.input)
    for name in RETAIL:
        tables[name].createOrReplaceTempView(name)
    for register in (
        register_product_stats,
        register_stock_search,
        register_address_lookup,
    ):
        register(spark, tables)
    return spark.sql(args.statement)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates an output folder as files land in an inbox."""
    store = TableStore(spark, args.output)
    trigger = TriggerConfig(args.every, args.files_per_batch)
    match args.stream:
        case "status-updates":
            ledger = StockLedger(spark, open_inputs(spark, args.input), args.output)
            query = stock.start_status_updates_stream(ledger, args.inbox, trigger)
        case "dump-stock":
            query = stock.start_dump_stock_stream(store, args.inbox, trigger)
        case "daily-revenue":
            sellers_df = open_inputs(spark, args.input)["sellers"]
            query = sales.start_daily_revenue_stream(
                store, args.inbox, sellers_df, trigger
            )
        case "product-sales":
            query = sales.start_product_sales_stream(
                store, args.inbox, args.line_inbox, trigger
            )
        case _:
            query = sales.start_customer_sessions_stream(
                store, args.inbox, args.as_of, pace=trigger
            )
    query.awaitTermination()


def _show_customer_spells(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the spells that `follow customer-spells` keeps, with their outcomes on a day."""
    return sales.customer_spells(TableStore(spark, args.folder), args.as_of)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="horma", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    query_parsers = subparsers.add_parser("run", help="Run a report or job by name.")
    query_parsers = query_parsers.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(queries().items()):
        _add_query(query_parsers, name, query)

    for name, handler in {
        "restore": _restore,
        "append-orders": _append_orders,
        "import-customers": _import_customers,
        "repair": _repair,
        "delete": _delete,
        "rekey": _rekey,
        "report-dump": _report_dump,
        "load-census": _load_census,
    }.items():
        load_parser = _add_command(subparsers, name, handler)
        load_parser.add_argument("folder", help="folder of text files")
        load_parser.add_argument(
            "--output", required=True, help="folder to publish the tables in"
        )
        if schema := {
            _delete: edits.DELETE_REQUEST_SCHEMA,
            _rekey: edits.REKEY_REQUEST_SCHEMA,
        }.get(handler):
            load_parser.add_argument(
                "requests", help=f"CSV file with a header and the columns {schema}"
            )
        if handler is _report_dump:
            load_parser.add_argument(
                "--as-of", type=date.fromisoformat, help="default: today"
            )
        if handler is _append_orders:
            load_parser.add_argument(
                "--by-counter", action="store_true", help="reuse no deleted id"
            )
        if handler is _import_customers:
            load_parser.add_argument(
                "records", help="Parquet table of customer records"
            )
            load_parser.add_argument(
                "--delete", help="Parquet table of the cliente_id to delete first"
            )

    _add_maintenance_commands(subparsers)

    search_parser = _add_command(subparsers, "search", _search)
    search_parser.add_argument(
        "requests", help="Parquet table with the columns model, color and size"
    )
    _add_input(search_parser)

    sql_parser = _add_command(subparsers, "sql", _run_sql)
    sql_parser.add_argument("statement")
    _add_input(sql_parser)

    sessions_parser = _add_command(subparsers, "spells", _show_customer_spells)
    sessions_parser.add_argument("folder", help="the stream's output folder")
    sessions_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today()
    )

    follow_parser = subparsers.add_parser("follow", help=_get_doc_summary(_run_stream))
    follow_parser.set_defaults(command=_run_stream)
    stream_parsers = follow_parser.add_subparsers(dest="stream", required=True)
    _add_input(_add_stream(stream_parsers, "status-updates"))
    _add_stream(stream_parsers, "dump-stock")
    _add_input(_add_stream(stream_parsers, "daily-revenue"))
    _add_stream(stream_parsers, "product-sales").add_argument(
        "line_inbox", help="folder of sale lines"
    )
    session_stream_parser = _add_stream(stream_parsers, "customer-spells")
    session_stream_parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat
    )
    return parser


def _add_maintenance_commands(subparsers) -> None:
    backup_parser = _add_command(subparsers, "backup", _backup)
    backup_parser.add_argument("file", help="the dump file to write or replace")
    _add_input(backup_parser)

    restore_parser = _add_command(subparsers, "restore-backup", _restore_backup)
    restore_parser.add_argument("file", help="the dump file to read")
    restore_parser.add_argument(
        "--output", required=True, help="folder to publish the tables in"
    )

    correction_parser = _add_command(subparsers, "correct-sales", _correct_sales)
    correction_parser.add_argument(
        "label", help="a name for this increment; each is applied once"
    )
    for table in _CORRECTION_TABLES:
        correction_parser.add_argument(
            "--" + table.replace("_", "-"), help="Parquet table of such rows"
        )
    correction_parser.add_argument(
        "--output", required=True, help="folder that keeps the statistics"
    )
    _add_input(correction_parser)

    as_of_parser = _add_command(subparsers, "as-of", _show_table_as_of)
    as_of_parser.add_argument("folder", help="the ledger's output folder")
    as_of_parser.add_argument(
        "table", choices=[ORDERS_TABLE, STOCK_TABLE, AUDIT_LOG_TABLE]
    )
    as_of_parser.add_argument("day", type=date.fromisoformat)

    _add_command(subparsers, "compact", _compact).add_argument(
        "folder", help="an output folder"
    )


def _add_command(
    subparsers, name: str, handler: Callable, about: Callable | None = None
):
    """Add a subcommand that returns a DataFrame, using its docstring or `about`'s as help text."""
    about = about or handler
    parser = subparsers.add_parser(
        name, help=_get_doc_summary(about), description=inspect.getdoc(about)
    )
    parser.set_defaults(command=handler)
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser


def _add_query(subparsers, name: str, query: Callable[..., DataFrame]) -> None:
    """Add a query subcommand, with an option for each parameter of a supported type."""
    option_names = []

    def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        query_kwargs = {option: getattr(args, option) for option in option_names}
        return query(spark, open_inputs(spark, args.input), **query_kwargs)

    parser = _add_command(subparsers, name, run_query, about=query)
    _add_input(parser)
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        if (option_kwargs := _get_option_kwargs(parameter)) is not None:
            option_names.append(parameter.name)
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"), **option_kwargs
            )


def _get_option_kwargs(parameter: inspect.Parameter) -> dict | None:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        return {"action": "store_true"}
    if param_type not in _PARSERS:
        return None
    return {
        "type": _PARSERS[param_type],
        "nargs": "*" if typing.get_origin(parameter.annotation) is Sequence else None,
        "default": parameter.default,
        "required": parameter.name == "output",
        "help": None if parameter.default is None else "default: %(default)s",
    }


def _add_stream(subparsers, name: str) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name)
    parser.add_argument("inbox", help="folder in which new files land")
    parser.add_argument(
        "--output", required=True, help="folder to publish the tables in"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="work a backlog off in steps"
    )
    return parser


def _add_input(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        action="append",
        required=True,
        metavar="FOLDER",
        help=_get_doc_summary(open_inputs),
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")
