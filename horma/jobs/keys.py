"""Re-key SKUs and customers, and merge duplicate SKUs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    min_by,
    try_divide,
    zeroifnull,
)

from horma.functions.numbers import sum_or_zero
from horma.operators.cascade import apply_key_changes, validate_key_changes
from horma.operators.ordered import number_rows
from horma.operators.rows import union_by_name
from horma.operators.updates import remap
from horma.plans.geography import HOME_STATE
from horma.runtime import settle_as_table
from horma.sources.retail import RETAIL, Source, Tables, open_tables
from horma.sources.schema import MONEY
from horma.sources.store import Output, TableStore


def update_key_cascade(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Renumber all SKUs by model, size and color, and cascade the new ids to stock and sales.

    Returns each SKU's old and new id, with its stock and sales totals from the published tables.
    """
    db = open_tables(spark, source)
    catalog_order = ["model_id", "size", "color_id", "sku_id"]
    max_id = _get_max_id(db, ["skus", "branch_stock", "receipt_lines"], "sku_id")
    numbered = number_rows(
        db["skus"].select(*catalog_order), "new_key", catalog_order, max_id
    )
    mapping = numbered.select(col("sku_id").alias("old_key"), "new_key")
    store = TableStore(spark, output)
    store.replace(
        apply_key_changes(
            RETAIL, db, "skus", validate_key_changes(RETAIL, db, "skus", mapping)
        )
    )

    published = union_by_name(
        [
            mapping.select(col("new_key").alias("sku_id"), "old_key"),
            store["branch_stock"].select("sku_id", "stock_id"),
            store["receipt_lines"].select("sku_id", "quantity"),
        ]
    )
    return (
        published.groupBy(col("sku_id").alias("new_sku_id"))
        .agg(
            F.max("old_key").alias("old_sku_id"),
            count("stock_id").alias("stock_rows"),
            count("quantity").alias("line_count"),
            sum_or_zero("quantity").alias("units_sold"),
        )
        .where(col("old_sku_id").isNotNull())
        .select("old_sku_id", "new_sku_id", "stock_rows", "line_count", "units_sold")
    )


def update_key_restrict(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    state: str = HOME_STATE
) -> DataFrame:
    """Assign new ids to the shoppers in `state`, except those referenced by a receipt.

    Returns every requested key change and the shopper's final id in the published table.
    """
    db = open_tables(spark, source)
    state_neighborhoods = db["neighborhoods"].where(col("state_code") == state)
    state_shoppers = db["shoppers"].join(
        state_neighborhoods, "neighborhood_id", "left_semi"
    )
    max_id = _get_max_id(db, ["shoppers", "receipts"], "customer_id")
    old_keys = state_shoppers.select(col("customer_id").alias("old_key"))
    mapping = number_rows(old_keys, "new_key", ["old_key"], max_id)
    requests = validate_key_changes(RETAIL, db, "shoppers", mapping)
    store = TableStore(spark, output)
    store.replace(apply_key_changes(RETAIL, db, "shoppers", requests))

    published = store["shoppers"].select(col("customer_id").alias("final_id"))
    return (
        requests.withColumn("final_id", explode(array("old_key", "new_key")))
        .join(published, "final_id", "left_semi")
        .select(
            col("old_key").alias("customer_id"),
            col("new_key").alias("requested_id"),
            col("blockers").alias("blocking_sales"),
            "final_id",
        )
    )


def merge_duplicate_skus(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Deduplicate SKUs by model, size and color, keeping the lowest id and remapping references.

    Stock rows, sale lines and purchase lines that share a key after remapping are aggregated.
    Also publishes `sku_map` and `stock_map`, which map each removed id to its surviving id.
    Returns every surviving stock row.
    """
    db = open_tables(spark, source)
    natural_key = ["model_id", "size_id", "color_id"]
    sku_map = settle_as_table(
        _map_duplicates_to_min_id(db["skus"], "sku_id", natural_key)
    )
    skus = db["skus"].join(
        sku_map.select(col("old_key").alias("sku_id")), "sku_id", "left_anti"
    )
    stock = remap(db["branch_stock"], "sku_id", sku_map)
    merged_stock = stock.groupBy("branch_id", "sku_id").agg(
        F.min("stock_id").alias("stock_id"),
        min_by("branch", "stock_id").alias("branch"),
        F.sum("quantity").alias("quantity"),
    )
    stock_map = settle_as_table(
        _map_duplicates_to_min_id(stock, "stock_id", ["branch_id", "sku_id"])
    )
    subtotal = F.sum("subtotal").alias("subtotal")
    store = TableStore(spark, output)
    store.replace(
        {
            "skus": skus,
            "branch_stock": merged_stock.select(*stock.columns),
            "receipt_lines": _merge_lines(db, "receipt_lines", sku_map, subtotal),
            "purchase_lines": _merge_lines(
                db, "purchase_lines", stock_map, _weighted_mean_unit_cost()
            ),
            "sku_map": sku_map,
            "stock_map": stock_map,
        }
    )

    duplicate_counts = (
        store["stock_map"].groupBy(col("new_key").alias("stock_id")).count()
    )
    line_counts = (
        store["receipt_lines"].groupBy("sku_id").agg(count("*").alias("lines"))
    )
    purchases = store["purchase_lines"].groupBy("stock_id")
    purchases = purchases.agg(
        count("*").alias("orders"), F.sum("quantity").alias("pairs")
    )
    return (
        store["branch_stock"]
        .join(duplicate_counts, "stock_id", "left")
        .join(purchases, "stock_id", "left")
        .join(line_counts, "sku_id", "left")
        .select(
            "stock_id",
            "branch_id",
            "sku_id",
            "quantity",
            (zeroifnull("count") + 1).alias("merged_rows"),
            zeroifnull("lines").alias("sku_lines"),
            zeroifnull("orders").alias("order_lines"),
            zeroifnull("pairs").alias("ordered"),
        )
    )


def _merge_lines(
    db: Tables, table_name: str, mapping: DataFrame, amount_agg: Column
) -> DataFrame:
    """Remap and aggregate the lines of merged items, passing all other lines through unchanged."""
    lines, (header_key, item_key) = db[table_name], RETAIL[table_name].primary_key
    old_and_new_ids = explode(array("old_key", "new_key")).alias(item_key)
    affected_items = settle_as_table(
        mapping.select(old_and_new_ids, "new_key").distinct()
    )
    merged = (
        lines.join(affected_items, item_key)
        .groupBy(header_key, col("new_key").alias(item_key))
        .agg(F.sum("quantity").alias("quantity"), amount_agg)
    )
    return union_by_name([merged, lines.join(affected_items, item_key, "left_anti")])


def _weighted_mean_unit_cost() -> Column:
    """Return the mean unit cost, weighted by absolute quantity to stay within the input range."""
    weight = F.abs(col("quantity").cast("bigint"))
    mean = try_divide(F.sum(weight * col("unit_cost")), F.sum(weight))
    return coalesce(mean, avg("unit_cost")).cast(MONEY.sql_type).alias("unit_cost")


def _get_max_id(db: Tables, table_names: Sequence[str], column: str) -> int:
    """Return the highest id, including dangling references so new ids never match orphaned rows."""
    ids = union_by_name(db[name].select(column) for name in table_names)
    return ids.agg(zeroifnull(F.max(column))).first()[0]


def _map_duplicates_to_min_id(
    df: DataFrame, id_column: str, key_columns: list[str]
) -> DataFrame:
    """Map each duplicate's id (`old_key`) to the lowest id (`new_key`) sharing `key_columns`."""
    duplicate_groups = (
        df.groupBy(*key_columns)
        .agg(F.min(id_column).alias("new_key"), count("*").alias("twins"))
        .where(col("twins") > 1)
    )
    return (
        df.join(settle_as_table(duplicate_groups), key_columns)
        .select(col(id_column).alias("old_key"), "new_key")
        .where(col("old_key") != col("new_key"))
    )
