"""Streaming jobs that update stock from order status updates and from dump files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from horma.jobs.ledger import StockLedger
from horma.plans.order_status import ARRIVAL_ORDER
from horma.runtime import settle
from horma.sources import dump
from horma.sources.dump_files import short_lines, stream_records
from horma.sources.dump_schema import DUMP
from horma.sources.store import Accumulate, Append, Change, TableStore
from horma.streaming.runner import (
    DEFAULT_TRIGGER,
    Inbox,
    TriggerConfig,
    start_store_stream,
    read_inbox,
)

DUMP_STOCK = "dump_stock"
QUARANTINE = "quarantine"

_STOCK_TABLE = DUMP["inventario_sucursales"]
_STOCK_VALUES = ["branch_id", "sku_id", "quantity"]


def start_status_updates_stream(
    ledger: StockLedger, inbox: Inbox, pace: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Apply incoming status updates to the ledger's orders, stock and audit log.

    Files must land in the order in which their updates arrived. An update that arrives after a
    newer one for the same order is rejected as stale; `late_update_repair` reconciles those.
    """
    updates = read_inbox(ledger.store.spark, inbox, "row_updates", pace)
    return start_store_stream(
        updates, ledger.store, partial(ledger.effects_of, order=ARRIVAL_ORDER), pace
    )


def start_dump_stock_stream(
    store: TableStore, inbox: Inbox, pace: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert the latest version of each stock row from incoming dump files into `dump_stock`.

    Versions are ordered by file name and position, not by arrival time, so a late file cannot
    overwrite a newer version.
    """

    def last_in_file_order(column: str) -> Column:
        return max_by(column, struct(*dump.ORIGIN_COLUMNS))

    measures = dict.fromkeys([*_STOCK_VALUES, *dump.ORIGIN_COLUMNS], last_in_file_order)
    measures["versions"] = F.sum

    def build_changes(records: DataFrame) -> dict[str, Change]:
        tuples = dump.parse_insert_tuples(
            short_lines(records, inbox), _STOCK_TABLE.name
        )
        validated = settle(dump.validate_tuples(tuples))
        increment = (
            validated.where(col("reason").isNull())
            .select(
                *dump.cast_fields(_STOCK_TABLE.fields), *dump.ORIGIN_COLUMNS, lit(1)
            )
            .toDF("stock_id", *measures)
            .groupBy("stock_id")
            .agg(*[agg_fn(name).alias(name) for name, agg_fn in measures.items()])
        )
        return {
            DUMP_STOCK: Accumulate(increment, ["stock_id"], measures),
            QUARANTINE: Append(validated.where(col("reason").isNotNull())),
        }

    return start_store_stream(
        stream_records(pace.reader(store.spark), inbox), store, build_changes, pace
    )
