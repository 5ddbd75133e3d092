"""Maintenance jobs for the landed database: purge inactive rows and close gaps in id sequences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from horma.jobs import edits
from horma.operators.constraints import row_key
from horma.operators.ordered import group_ordered
from horma.operators.rows import union_by_name
from horma.runtime import settle_as_table
from horma.sources.counters import AUTO_INCREMENT_TABLES, seed_counters
from horma.sources.dump import load_tables
from horma.sources.dump_schema import DUMP
from horma.sources.retail import Source, open_tables
from horma.sources.store import Output
from horma.sources.text_files import read_landing_lines


def dump_delete_rows(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    since: date = date(2025, 10, 1),
) -> DataFrame:
    """Purge inactive customers, sellers and suppliers, and unused models, from the landed database.

    Requests deletion of those with no sale or order after `since`, their addresses, and all models.
    Foreign key constraints protect rows still in use. Returns every requested or deleted row.
    """
    tables = load_tables(
        lines := read_landing_lines(open_tables(spark, source), "dump")
    )
    sales = tables["ventas"].where(col("fecha") > since)
    orders = tables["pedidos"].where(col("fecha_pedido") > since)
    candidates = {
        name: tables[name].join(activity.select(key).distinct(), key, "left_anti")
        for name, activity in {
            "clientes": sales,
            "vendedores": sales,
            "proveedores": orders,
        }.items()
        for key in DUMP[name].primary_key
    }
    address_ids = union_by_name(
        df.select("id_direccion") for df in candidates.values()
    ).distinct()
    candidates["direcciones"] = tables["direcciones"].join(
        address_ids, "id_direccion", "left_semi"
    )
    candidates["modelos"] = tables["modelos"]
    requests = settle_as_table(
        union_by_name(
            df.select(
                lit(name).alias("table_name"), row_key(DUMP[name]).alias("row_key")
            )
            for name, df in candidates.items()
        )
    )
    store = edits.delete_rows(tables, requests, output, seed_counters(tables, lines))

    rows_by_status = {
        "requested": requests,
        "deleted": store[edits.DELETED_ROWS_TABLE],
        "blocked": store[edits.BLOCKING_ROWS_TABLE].select("request.*"),
    }
    return (
        union_by_name(
            df.withColumn(status, lit(True)) for status, df in rows_by_status.items()
        )
        .groupBy("table_name", "row_key")
        .agg(
            (count("requested") > 0).alias("requested"),
            (count("deleted") > 0).alias("deleted"),
            count("blocked").alias("blockers"),
        )
    )


def dump_rekey_rows(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Re-key each row of the landed database to its rank, if that id is free and constraints allow.

    Returns each re-key request with its outcome and the row's published state.
    """
    tables = load_tables(
        lines := read_landing_lines(open_tables(spark, source), "dump")
    )
    ids = union_by_name(
        tables[name]
        .select(lit(name), DUMP[name].id_column)
        .toDF("table_name", "old_id")
        for name in AUTO_INCREMENT_TABLES
    )
    ranked = group_ordered(ids, ["table_name"], ["old_id"]).with_rank("new_id").rows
    requests = ranked.where("old_id != new_id")
    store = edits.rekey_rows(tables, requests, output, seed_counters(tables, lines))

    is_rekeyed = col("reason").isNull()
    return (
        union_by_name(
            [store[edits.CHANGED_IDS_TABLE], store[edits.REJECTED_REQUESTS_TABLE]]
        )
        .withColumn("outcome", coalesce("reason", lit("changed")))
        .withColumn(
            "final_id", when(is_rekeyed, col("new_id")).otherwise(col("old_id"))
        )
        .join(
            edits.id_usage(store).withColumnRenamed("id", "final_id"),
            ["table_name", "final_id"],
        )
        .select(
            "table_name",
            "old_id",
            "new_id",
            "outcome",
            "final_id",
            "parent_ids",
            "referring_rows",
        )
    )
