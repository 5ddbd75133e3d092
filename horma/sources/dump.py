"""Parse SQL dump lines into validated, typed rows using only built-in Spark expressions.

Only the data is read: lines of the form ``INSERT INTO `table` VALUES (field,...),(field,...);``.
A field is an unquoted `NULL`, an unquoted number, or a single-quoted string with backslash escapes.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    concat,
    count,
    floor,
    get,
    ifnull,
    instr,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from horma.functions.domains import (
    column_specs,
    faults,
    specs_by_table,
    cast_to_field_type,
)
from horma.functions.text import fold
from horma.runtime import settle, settle_as_table
from horma.sources.dump_schema import DUMP
from horma.sources.schema import Field

# A tuple's source location. Sorting by these columns gives file order.
ORIGIN_COLUMNS = ["file_name", "line_no", "tuple_no"]

# Rejection reasons for lines and tuples.
MALFORMED_LINE = "broken_line"
UNKNOWN_TABLE = "unknown_table"
BAD_COLUMN_LIST = "bad_column_list"
INVALID = "invalid"
DUPLICATE = "duplicate"

# Chunk size for distributing the tuples of a long, unsplit line across tasks.
TUPLES_PER_CHUNK = 10_000

INSERT = "INSERT INTO "

# Quantifiers are possessive, so a line of any length is matched in linear time without recursion.
NAME = r"`([A-Za-z0-9_]++)`"
TEXT = r"'(?:[^'\\]++|\\(?s:.))*+'"
_FIELD = rf"(?:-?[0-9]++(?:\.[0-9]++)?+|{TEXT}|NULL)"
TUPLE = rf"\({_FIELD}(?:,{_FIELD})*+\)"
_VALUES = rf"VALUES {TUPLE}(?:,{TUPLE})*+;"
_COLUMN_LIST = rf"\({NAME}(?:,{NAME})*+\) "

# Cheaper patterns for tokenizing a line that is already known to be well formed.
_ANY_TUPLE = rf"\(((?:[^'`)]++|{TEXT})++)\)"
_ANY_FIELD = rf"[^'(,)]++|{TEXT}"

# Quotes can be safely stripped from strings that have no commas or escapes and aren't 'NULL'.
_ONLY_PLAIN_TEXT = r"\A(?:[^']*+'(?!NULL')[^',\\]*+')*+[^']*+\z"

# Escape sequences for control characters. Any other escaped character is taken literally.
_ESCAPES = {r"\n": "\n", r"\r": "\r", r"\0": "\x00", r"\Z": "\x1a"}


def parse_insert_tuples(
    lines_df: DataFrame, table_name: str | None = None, named_columns: bool = False
) -> DataFrame:
    """Parse INSERT lines into one row per tuple with its origin, `table_name` and `fields`.

    A malformed INSERT produces a single row with `tuple_no` 0 and its raw text in `broken_line`.
    If `table_name` is given, tuples for other tables are skipped. If `named_columns` is true, each
    line must have a column list, which is returned in `columns`.

    Also accepts pre-split lines from `dump_files.read_dump`. If a malformed line spans several of
    those rows, its text continues from `tuple_no` 1 onward.
    """
    line = F.col("line")
    is_presplit = "tuples_before" in lines_df.columns
    if not is_presplit:
        lines_df = lines_df.withColumns(
            {"tuples_before": lit(0), "is_broken": lit(False)}
        )
    columns_pattern = _COLUMN_LIST if named_columns else ""
    # Continuation chunks of a long line were already validated when the line was split.
    is_validated = (F.col("tuples_before") > 0) & lit(not named_columns)
    is_insert = is_validated | line.rlike(
        rf"\A{INSERT}{NAME} {columns_pattern}{_VALUES}\z"
    )
    is_well_formed = is_insert & ~F.col("is_broken")
    header_columns = {"table_name": regexp_extract(line, rf"\A{INSERT}{NAME}", 1)}
    if named_columns:
        column_list = regexp_extract(line, _COLUMN_LIST, 0)
        header_columns["columns"] = regexp_extract_all(column_list, lit(NAME), 1)
    inserts_df = lines_df.where(
        line.startswith(INSERT) | F.col("is_broken")
    ).withColumns({**header_columns, "broken_line": when(~is_well_formed, line)})
    is_parsable = F.col("broken_line").isNull()
    if table_name is not None:
        inserts_df = inserts_df.where(
            (F.col("table_name") == table_name) | ~is_parsable
        )
    is_plain = ~line.contains("'") | line.rlike(_ONLY_PLAIN_TEXT)
    tuples = when(is_parsable, _split_tuples(line, F.col("is_plain")))
    fields = _fields(F.col("tuple"), F.col("is_plain"))
    tuples_df = (
        inserts_df.withColumn("is_plain", is_plain)
        .select("*", posexplode_outer(tuples).alias("pos", "tuple"))
        .withColumn("tuple_no", F.col("tuples_before") + zeroifnull(F.col("pos") + 1))
        .withColumn("table_name", when(is_parsable, F.col("table_name")))
    )
    if not is_presplit:
        num_partitions = int(
            lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunk_id = floor(F.col("tuple_no") / TUPLES_PER_CHUNK)
        tuples_df = tuples_df.repartition(
            num_partitions, "file_name", "line_no", chunk_id
        )
    return tuples_df.select(
        *ORIGIN_COLUMNS, *header_columns, fields.alias("fields"), "broken_line"
    )


def format_sql_literal(field: Field) -> Column:
    """Format a column as a SQL literal: a number, a quoted and escaped string, or NULL."""
    text = F.col(field.name).cast("string")
    if not field.domain.sql_type.startswith(("int", "bigint", "decimal")):
        if field.domain.sql_type == "string":
            for escape, character in {"\\\\": "\\", "\\'": "'", **_ESCAPES}.items():
                text = replace(text, lit(character), lit(escape))
        text = concat(lit("'"), text, lit("'"))
    return ifnull(text, lit("NULL"))


def filter_insert_lines(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Return the INSERT lines for one table, including malformed ones."""
    return lines_df.where(F.col("line").startswith(f"{INSERT}`{table_name}` "))


def validate_tuples(tuples_df: DataFrame) -> DataFrame:
    """Validate each tuple against its table schema.

    Adds the validation errors as `faults`, and a rejection `reason` that is null for valid tuples.
    """
    specs = try_element_at(specs_by_table(DUMP), "table_name")
    is_known_table = F.col("table_name").isin(*DUMP)
    return tuples_df.withColumn("faults", faults(F.col("fields"), specs)).withColumn(
        "reason", _rejection_reason(~is_known_table, UNKNOWN_TABLE)
    )


def validate_named_tuples(tuples_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate tuples like `validate_tuples`, for INSERTs with an explicit column list.

    The list may name any of `fields`, each at most once. If it is valid, values are reordered to
    match `fields`. Omitted columns take their default, or null if they have none. Explicit NULLs
    are preserved.
    """
    column_names = F.col("columns")
    raw_values = F.col("fields")
    allowed_names = lit([field.name for field in fields])
    is_valid_list = size(array_intersect(column_names, allowed_names)) == size(
        column_names
    )
    aligned_values = [
        when(
            array_contains(column_names, field.name),
            get(raw_values, array_position(column_names, field.name).cast("int") - 1),
        ).otherwise(lit(field.default))
        for field in fields
    ]
    can_align = is_valid_list & (size(raw_values) == size(column_names))
    return tuples_df.withColumns(
        {
            "fields": when(can_align, array(*aligned_values)).otherwise(raw_values),
            "faults": when(
                can_align, faults(array(*aligned_values), column_specs(fields))
            ),
        }
    ).withColumn("reason", _rejection_reason(F.col("faults").isNull(), BAD_COLUMN_LIST))


def classify_tuples(lines_df: DataFrame) -> DataFrame:
    """Parse and validate a dump's tuples, flag duplicates and materialize the result.

    The output is partitioned by `shelf`: the table name for accepted tuples, otherwise the
    rejection reason. Valid tuples are deduplicated by table and primary key, accepting the first
    in file order. Duplicate keys are found with a single aggregation.
    """
    is_valid = F.col("reason").isNull()
    origin = struct(*ORIGIN_COLUMNS)
    tuples_df = settle(
        validate_tuples(parse_insert_tuples(lines_df)).withColumn("key", _primary_key())
    )
    duplicate_keys_df = (
        tuples_df.where(is_valid)
        .groupBy("table_name", "key")
        .agg(F.min(origin).alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    classified_df = (
        tuples_df.join(
            settle_as_table(duplicate_keys_df), ["table_name", "key"], "left"
        )
        .withColumn(
            "reason", coalesce("reason", when(origin > F.col("first"), DUPLICATE))
        )
        .select(
            *tuples_df.drop("key").columns,
            coalesce("reason", "table_name").alias("shelf"),
        )
    )
    # Rebalance to avoid writing one file per task per table, both here and when publishing.
    return settle_as_table(
        classified_df.hint("rebalance", "shelf"), partition_by="shelf"
    )


def get_loaded_table(tuples_df: DataFrame, table_name: str) -> DataFrame:
    """Return one table's accepted rows, cast to its schema, from `classify_tuples` output."""
    return tuples_df.where(f"shelf = '{table_name}'").select(
        cast_fields(DUMP[table_name].fields)
    )


def get_rejected_records(tuples_df: DataFrame) -> DataFrame:
    """Return the rejected lines and tuples from `classify_tuples` output, each with a `reason`."""
    return tuples_df.where(~F.col("shelf").isin(*DUMP)).drop("shelf")


def cast_fields(fields: Sequence[Field]) -> list[Column]:
    """Cast the `fields` array of a valid tuple to named, typed columns."""
    return [
        cast_to_field_type(f"get(fields, {i})", field) for i, field in enumerate(fields)
    ]


def read_table(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Load one table from dump lines as a restore would, without parsing other tables' lines."""
    return get_loaded_table(
        classify_tuples(filter_insert_lines(lines_df, table_name)), table_name
    )


def load_tables(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Load all tables from dump lines as a restore would, without publishing them."""
    tuples_df = classify_tuples(lines_df)
    return {name: get_loaded_table(tuples_df, name) for name in DUMP}


def _rejection_reason(condition: Column, reason: str) -> Column:
    return (
        when(F.col("broken_line").isNotNull(), MALFORMED_LINE)
        .when(condition, reason)
        .when(size("faults") > 0, INVALID)
    )


def _primary_key() -> Column:
    """Build a tuple's primary key, normalized for comparison.

    Tables with the same key layout share one branch of the expression.
    """
    tables_by_layout = defaultdict(list)
    for name, table in DUMP.items():
        key_fields = [
            (table.columns.index(col), table.field(col)) for col in table.primary_key
        ]
        tables_by_layout[
            tuple((i, field.domain.is_text) for i, field in key_fields)
        ].append(name)

    def normalize(index: int, is_text: bool) -> Column:
        value = get("fields", index)
        return fold(value) if is_text else value.try_cast("bigint").cast("string")

    return coalesce(
        *[
            when(
                F.col("table_name").isin(names),
                array(*[normalize(*spec) for spec in layout]),
            )
            for layout, names in tables_by_layout.items()
        ]
    )


def _split_tuples(line: Column, is_plain: Column) -> Column:
    """Split a well-formed line into tuples, stripping their parentheses."""
    start = instr(line, " VALUES (") + len(" VALUES (")
    values_text = substring(line, start, length(line) - start - 1)
    regex_tuples = regexp_extract_all(line, lit(_ANY_TUPLE), 1)
    return when(is_plain, split(values_text, r"\),\(")).otherwise(regex_tuples)


def _fields(text: Column, is_plain: Column) -> Column:
    """Parse a tuple's values, splitting on commas if it or its line matches `_ONLY_PLAIN_TEXT`."""
    unquoted_values = split(replace(text, lit("'")), ",")
    values_with_nulls = transform(
        unquoted_values, lambda field: when(field != "NULL", field)
    )
    split_values = when(text.contains("NULL"), values_with_nulls).otherwise(
        unquoted_values
    )
    regex_values = transform(regexp_extract_all(text, lit(_ANY_FIELD), 0), _parse_value)
    return when(is_plain | text.rlike(_ONLY_PLAIN_TEXT), split_values).otherwise(
        regex_values
    )


def _parse_value(field: Column) -> Column:
    text = substring(field, 2, length(field) - 2)
    return (
        when(field.contains("\\"), _unescape(text))
        .when(field.startswith("'"), text)
        .when(field != "NULL", field)
    )


def _unescape(text: Column) -> Column:
    """Decode escape sequences, splitting on escaped backslashes first to avoid double decoding."""

    def unescape_segment(segment: Column) -> Column:
        for escape, character in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return replace(segment, lit("\\"))

    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
