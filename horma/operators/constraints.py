"""Validate existing data against a schema's key constraints, ignoring case and accents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, inline, lit, struct

from horma.functions.text import fold
from horma.operators.rows import union_by_name
from horma.runtime import run_concurrently, settle_as_table
from horma.sources.schema import Field, Schema, Table, Tables


def normalized_key(field: Field) -> Column:
    """Return the field's column, normalized for key comparison."""
    return fold(field.name) if field.domain.is_text else col(field.name)


def row_key(table: Table) -> Column:
    """Return a row's primary key values as a comma-separated string."""
    return concat_ws(",", *table.primary_key)


def verify_keys(schema: Schema, tables: Tables) -> None:
    """Raise ValueError if any table violates a primary, unique or foreign key constraint."""
    primary_keys = union_by_name(
        tables[name].select(
            lit(name).alias("table_name"), row_key(table).alias("row_id")
        )
        for name, table in schema.items()
    )
    key_counts = primary_keys.groupBy(
        "table_name", fold("row_id").alias("row_id")
    ).count()
    checks = {
        "primary": key_counts.where("count > 1").first,
        "unique": lambda: find_unique_key_violations(schema, tables).first(),
        "foreign": lambda: orphan_rows(schema, tables).first(),
    }
    for kind, row in run_concurrently(primary_keys.sparkSession, checks).items():
        if row:
            raise ValueError(
                f"Row {row.row_id} of {row.table_name} breaks a {kind} key."
            )


def find_unique_key_violations(schema: Schema, tables: Tables) -> DataFrame:
    """Return every row whose unique key is duplicated. Keys that contain a null never match.

    Columns: `table_name`, `key`, `row_id`, and the duplicate group's `first_id` and `group_size`.
    """
    keyed_tables = [table for table in schema.values() if table.unique_key]
    all_numeric = not any(
        table.field(table.id_column).domain.is_text for table in keyed_tables
    )
    id_type = "bigint" if all_numeric else "string"

    def select_unique_keys(table: Table) -> DataFrame:
        key = array(
            *[
                normalized_key(table.field(name)).cast("string")
                for name in table.unique_key
            ]
        )
        return (
            tables[table.name]
            .dropna(subset=list(table.unique_key))
            .select(
                lit(table.name).alias("table_name"),
                key.alias("key"),
                col(table.id_column).cast(id_type).alias("row_id"),
            )
        )

    keys = union_by_name(map(select_unique_keys, keyed_tables))
    duplicate_groups = (
        keys.groupBy("table_name", "key")
        .agg(F.min("row_id").alias("first_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
    )
    return keys.join(settle_as_table(duplicate_groups), ["table_name", "key"])


def find_foreign_key_violations(schema: Schema, tables: Tables) -> DataFrame:
    """Return each foreign key `value` missing from its parent table, with its number of `rows`.

    Values are aggregated before the join with the parent, so a hot key reaches it as a single row.
    """

    def find_orphan_values(table: Table, fk: Field) -> DataFrame:
        return (
            tables[table.name]
            .groupBy(normalized_key(fk).alias("value"))
            .agg(count("*").alias("rows"))
            .where(col("value").isNotNull())
            .join(_ids(schema[fk.parent], tables), "value", "left_anti")
            .withColumns({"table_name": lit(table.name), "column_name": lit(fk.name)})
        )

    return union_by_name(
        find_orphan_values(table, fk)
        for table in schema.values()
        for fk in table.foreign_keys
    )


def orphan_rows(schema: Schema, tables: Tables) -> DataFrame:
    """Return each (row, foreign key) whose parent is missing, using one join for the whole schema.

    Columns: `table_name`, `column_name`, `parent`, and the `value` and `row_id` as strings.
    """

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        fk_structs = [
            struct(lit(fk.name), lit(fk.parent), normalized_key(fk).cast("string"))
            for fk in table.foreign_keys
        ]
        return tables[table.name].select(
            lit(table.name).alias("table_name"),
            row_key(table).alias("row_id"),
            inline(array(*fk_structs)).alias("column_name", "parent", "value"),
        )

    parents = {fk.parent for table in schema.values() for fk in table.foreign_keys}
    parent_keys = union_by_name(
        _ids(schema[name], tables).selectExpr(
            f"'{name}' AS parent", "string(value) AS value"
        )
        for name in sorted(parents)
    )
    return (
        union_by_name(
            unpivot_foreign_keys(table)
            for table in schema.values()
            if table.foreign_keys
        )
        .where(col("value").isNotNull())
        # Spark would push an anti-join into each union branch and rescan all parents for each one.
        .join(parent_keys.withColumn("found", lit(True)), ["parent", "value"], "left")
        .where(col("found").isNull())
        .drop("found")
    )


def _ids(table: Table, tables: Tables) -> DataFrame:
    return tables[table.name].select(
        normalized_key(table.field(table.id_column)).alias("value")
    )
