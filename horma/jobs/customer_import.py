"""Import flat customer records into a restored database while preserving its key constraints.

Each record is normalized into a neighborhood, an address and a customer. Existing neighborhoods and
addresses are reused when they match. New rows get ids from the stored counters in `customer_id`
order, so the result is the same as inserting the records sequentially.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    size,
    struct,
    when,
)

from horma.functions.domains import column_specs, faults, cast_to_field_type
from horma.functions.text import fold
from horma.jobs.restore import (
    IMPORTED_CUSTOMERS_TABLE,
    REJECTED_CUSTOMERS_TABLE,
    restore_lines,
)
from horma.operators.constraints import normalized_key
from horma.operators.ordered import number_rows
from horma.operators.rows import union_by_name
from horma.runtime import scratch_scope, settle_as_table
from horma.sources.counters import max_counters, next_ids, seed_counters
from horma.sources.dump_files import read_dump
from horma.sources.dump_schema import DUMP
from horma.sources.retail import Source, open_tables
from horma.sources.schema import Tables
from horma.sources.store import Append, Output, Replace, TableStore, Upsert
from horma.sources.text_files import read_landing_lines

IMPORTED = IMPORTED_CUSTOMERS_TABLE
REFUSED = REJECTED_CUSTOMERS_TABLE
BLOCKED_DELETES_TABLE = "blocked_customer_deletes"

ORPHAN = "orphan"
INVALID = "invalid"
DUPLICATE = "duplicate"
INSERTED = "inserted"

# Target table -> {target column: source column}. Parent tables come before their children.
TARGET_COLUMN_MAPPINGS = {
    "colonias": {
        "nombre": "neighborhood",
        "cp": "postal_code",
        "clave_mun": "municipality_code",
    },
    "direcciones": {"calle": "street", "num_ext": "ext_no", "num_int": "int_no"},
    "clientes": {
        "nombre": "first_name",
        "apellido1": "surname1",
        "apellido2": "surname2",
        "fecha_nacimiento": "birth_date",
        "telefono": "phone",
        "sexo": "sex",
        "email": "email",
    },
}
VALUES = [
    value for columns in TARGET_COLUMN_MAPPINGS.values() for value in columns.values()
]

_ID_COLUMNS = [DUMP[name].id_column for name in reversed(TARGET_COLUMN_MAPPINGS)]


def import_into_dump(
    spark: SparkSession,
    folder: str | os.PathLike,
    delete_requests: DataFrame | None,
    records: DataFrame,
    output: Output = None,
) -> DataFrame:
    """Run `import_customers` on `output`, restoring the dump first if the store is empty."""
    store = TableStore(spark, output)
    if not store.version:
        restore_lines(read_dump(spark, folder), store)
    return import_customers(store, records, delete_requests)


def dump_import_customers(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replace the landed database's customers that have no sales with the retail shoppers."""
    db = open_tables(spark, source)
    store = TableStore(spark, output)
    if not store.version:
        restore_lines(read_landing_lines(db, "dump"), store)
    retained_ids = [
        store[name].select("cliente_id")
        for name in ("ventas", IMPORTED)
        if name in store
    ]
    inactive = store["clientes"].join(
        union_by_name(retained_ids).distinct(), "cliente_id", "left_anti"
    )
    return import_customers(store, shopper_records(db), inactive)


def shopper_records(db: Tables) -> DataFrame:
    """Return shoppers as import records, with a null municipality for unknown neighborhoods."""
    neighborhoods = db["neighborhoods"].withColumnRenamed("name", "neighborhood")
    return db["shoppers"].join(neighborhoods, "neighborhood_id", "left")


def import_customers(
    store: TableStore, records: DataFrame, delete_requests: DataFrame | None = None
) -> DataFrame:
    """Delete the customers whose `cliente_id` is in `delete_requests`, then import `records`.

    Customers with sales are kept and listed in `blocked_customer_deletes`. Each record must have a
    unique `customer_id` and the `VALUES` columns. Its `outcome` is the first that applies:

    - `orphan`: its municipality is null or not in the database.
    - `invalid`: a value violates its target column's constraints.
    - `duplicate`: an existing customer or a valid record with a lower `customer_id` has its email.
    - `inserted`: returned with its three assigned ids, even if an earlier run inserted it.

    All changes and id counters are published atomically. `refused_customers` stores the rejected
    records with the rules they violate.
    """
    customer_ids = records.select(col("customer_id").cast("bigint"))
    with scratch_scope():
        string_columns = [col(column).cast("string") for column in VALUES]
        records = settle_as_table(
            records.select(col("customer_id").cast("bigint"), *string_columns)
        )
        if records.agg(count("*") > count_distinct("customer_id")).first()[0]:
            raise ValueError("Every record needs a customer_id of its own.")
        deletable_ids, blocked_ids = _split_delete_requests(store, delete_requests)
        remaining = store["clientes"].join(deletable_ids, "cliente_id", "left_anti")
        validated = settle_as_table(_validate_new_records(records, remaining, store))

        counters, new_rows = next_ids(store), {}
        accepted = validated.where(col("outcome") == INSERTED)
        for name in TARGET_COLUMN_MAPPINGS:
            existing = None if name == "clientes" else store[name]
            accepted, new_rows[name] = _assign_ids(
                accepted, name, existing, counters[name]
            )

        rejected = validated.where(col("outcome") != INSERTED)
        store.publish(
            {
                **{name: Append(df) for name, df in new_rows.items()},
                "clientes": Upsert(
                    new_rows["clientes"], ["cliente_id"], removed=deletable_ids
                ),
                IMPORTED: Upsert(
                    accepted.select("customer_id", *_ID_COLUMNS), ["customer_id"]
                ),
                REFUSED: Upsert(
                    rejected,
                    ["customer_id"],
                    removed=_get_matching_customer_rows(store, REFUSED, records),
                ),
                BLOCKED_DELETES_TABLE: Replace(blocked_ids),
            },
            next_ids=max_counters(counters, seed_counters(new_rows)),
        )

    rejected = _get_matching_customer_rows(store, REFUSED, customer_ids).select(
        "customer_id", "outcome"
    )
    inserted = _get_matching_customer_rows(store, IMPORTED, customer_ids).join(
        rejected, "customer_id", "left_anti"
    )
    return union_by_name([rejected, inserted.withColumn("outcome", lit(INSERTED))])


def _get_matching_customer_rows(
    store: TableStore, table_name: str, records: DataFrame
) -> DataFrame | None:
    return (
        store[table_name].join(records, "customer_id", "left_semi")
        if table_name in store
        else None
    )


def _split_delete_requests(
    store: TableStore, delete_requests: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split the requested customer ids into deletable (no sales) and blocked (has sales)."""
    existing_ids = store["clientes"].select("cliente_id")
    if delete_requests is None:
        return existing_ids.limit(0), existing_ids.limit(0)
    sales_counts = store["ventas"].groupBy("cliente_id").agg(count("*").alias("sales"))
    requested = existing_ids.join(
        delete_requests.select("cliente_id"), "cliente_id", "left_semi"
    )
    requested = settle_as_table(requested.join(sales_counts, "cliente_id", "left"))
    return requested.where("sales IS NULL").drop("sales"), requested.dropna().drop(
        "sales"
    )


def _validate_new_records(
    records: DataFrame, customers: DataFrame, store: TableStore
) -> DataFrame:
    """Return the records not yet imported, each with its `outcome` and `faults`."""
    existing_emails = customers.select(fold("email").alias("email_key"), "cliente_id")
    keyed = records.withColumns(
        {"email_key": fold("email"), "code": fold("municipality_code")}
    )
    if IMPORTED in store:
        already_imported = store[IMPORTED].join(existing_emails, "cliente_id")
        keyed = keyed.join(already_imported, ["customer_id", "email_key"], "left_anti")

    fields = [
        DUMP[name].field(column)
        for name in TARGET_COLUMN_MAPPINGS
        for column in TARGET_COLUMN_MAPPINGS[name]
    ]
    municipality_codes = store["municipios"].select(
        fold("clave").alias("code"), lit(True).alias("is_placed")
    )
    validated = settle_as_table(
        keyed.join(municipality_codes.distinct(), "code", "left").withColumn(
            "faults", faults(array(VALUES), column_specs(fields))
        )
    )
    is_valid = col("is_placed") & (size("faults") == 0)
    first_per_email = settle_as_table(
        validated.where(is_valid)
        .groupBy("email_key")
        .agg(F.min("customer_id").alias("customer_id"))
        .join(existing_emails.select("email_key").distinct(), "email_key", "left_anti")
        .select("customer_id", lit(True).alias("is_first"))
    )
    validation_result = (
        when(
            col("is_placed").isNull(),
            _build_rejection(ORPHAN, "clave_mun", "municipality_code"),
        )
        .when(~is_valid, struct(lit(INVALID).alias("outcome"), "faults"))
        .when(col("is_first").isNull(), _build_rejection(DUPLICATE, "email", "email"))
        .otherwise(struct(lit(INSERTED).alias("outcome"), "faults"))
    )
    return (
        validated.join(first_per_email, "customer_id", "left")
        .withColumn("verdict", validation_result)
        .select(*records.columns, "verdict.*")
    )


def _build_rejection(outcome: str, target_column: str, source_column: str) -> Column:
    rule = {ORPHAN: "foreign_key", DUPLICATE: "unique_key"}[outcome]
    violation = f"struct('{target_column}' AS column_name, '{rule}' AS rule, {source_column} AS value)"
    return expr(f"struct('{outcome}' AS outcome, array({violation}) AS faults)")


def _assign_ids(
    records: DataFrame, table_name: str, existing: DataFrame | None, next_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records with their surrogate key for a table, and the new rows to insert into it.

    If `existing` rows match on the unique key, the lowest id is reused. New rows are deduplicated
    on that key, keeping the lowest `customer_id`. A key containing a null never matches another.
    """
    table = DUMP[table_name]
    id_column = DUMP[table_name].id_column
    fields = [field for field in table.fields if field.name != id_column]
    values = [
        cast_to_field_type(
            TARGET_COLUMN_MAPPINGS[table_name].get(field.name, field.name), field
        )
        for field in fields
    ]
    if existing is None:
        numbered = number_rows(records, id_column, ["customer_id"], after=next_id - 1)
        return numbered, numbered.select(id_column, *values)

    key_columns = [
        normalized_key(table.field(column)).alias(column) for column in table.unique_key
    ]
    key_has_null = greatest(*[col(column).isNull() for column in table.unique_key])

    def build_join_key(record_id: Column) -> Column:
        discriminator = when(key_has_null, record_id.cast("bigint")).alias("owner")
        return struct(*key_columns, discriminator).alias("key")

    candidates = records.select("customer_id", struct("*").alias("record"), *values)
    candidates = settle_as_table(
        candidates.select("*", build_join_key(col("customer_id")))
    )
    existing_ids = existing.groupBy(build_join_key(lit(None))).agg(
        F.min(id_column).alias(id_column)
    )
    first_per_key = candidates.groupBy("key").agg(
        F.min("customer_id").alias("customer_id")
    )
    first_per_key = settle_as_table(first_per_key.join(existing_ids, "key", "left"))
    to_insert = candidates.join(
        first_per_key.where(col(id_column).isNull()), "customer_id", "left_semi"
    )
    new_rows = number_rows(
        to_insert.drop("record"), id_column, ["customer_id"], after=next_id - 1
    )
    id_lookup = union_by_name(
        df.select("key", id_column)
        for df in (first_per_key.dropna(subset=id_column), new_rows)
    )
    records_with_ids = candidates.join(settle_as_table(id_lookup), "key").select(
        "record.*", id_column
    )
    return records_with_ids, new_rows.select(table.columns)
