"""Validate raw string values against their column domains and cast them to the column types."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    expr,
    from_json,
    length,
    lit,
    struct,
    when,
    zip_with,
)

from horma.functions.enums import SEXES, STATUSES, normalize_enum
from horma.sources.schema import Field, Schema

_ENUMS = {"sex": SEXES, "status": STATUSES}

# For each non-text column kind: the rule reported for invalid values, and the regex for valid ones.
_FORMATS = {
    "id": ("number", r"[0-9]+"),
    "quantity": ("number", r"-?[0-9]+"),
    "money": ("number", r"-?[0-9]{1,8}(\.[0-9]{1,2})?"),
    "size": ("number", r"-?[0-9]{1,2}(\.[0-9])?"),
    "date": ("date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "time": ("time", r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"),
    **{kind: ("enum", f"(?i:{'|'.join(allowed)})") for kind, allowed in _ENUMS.items()},
}
MAX_ID = 4294967295

_SPECS_TYPE = (
    "array<struct<name: string, kind: string, max_length: int, nullable: boolean>>"
)


def column_specs(fields: Sequence[Field]) -> Column:
    """Return the field specs as a literal array, for use with `faults`."""
    return from_json(lit(json.dumps(_build_specs(fields))), _SPECS_TYPE)


def specs_by_table(schema: Schema) -> Column:
    """Return a literal map of table name to `column_specs`, so one expression checks all tables."""
    specs = {name: _build_specs(table.fields) for name, table in schema.items()}
    return from_json(lit(json.dumps(specs)), f"map<string, {_SPECS_TYPE}>")


def faults(values: Column, specs: Column) -> Column:
    """Return an array of (`column_name`, `rule`, `value`) structs, one per invalid value.

    A row with the wrong number of values yields a single `field_count` violation for column `*`.
    """
    checks = zip_with(
        values,
        specs,
        lambda value, spec: _build_violation(
            spec["name"], _get_violated_rule(value, spec), value
        ),
    )
    count_violation = _build_violation(
        lit("*"), lit("field_count"), lit(None).cast("string")
    )
    return when(
        array_size(values) != array_size(specs), array(count_violation)
    ).otherwise(F.filter(checks, lambda check: check["rule"].isNotNull()))


def cast_to_field_type(expression: str, field: Field) -> Column:
    """Cast a validated SQL expression to the field's type; enums get their canonical spelling."""
    if field.domain.kind in _ENUMS:
        return normalize_enum(expr(expression), _ENUMS[field.domain.kind]).alias(
            field.name
        )
    return expr(f"try_cast({expression} AS {field.domain.sql_type}) AS {field.name}")


def _build_specs(fields: Sequence[Field]) -> list[dict]:
    return [
        {
            "name": field.name,
            "kind": field.domain.kind,
            "max_length": field.domain.max_length,
            "nullable": field.nullable,
        }
        for field in fields
    ]


def _build_violation(column_name: Column, rule: Column, value: Column) -> Column:
    return struct(
        column_name.alias("column_name"), rule.alias("rule"), value.alias("value")
    )


def _get_violated_rule(value: Column, spec: Column) -> Column:
    range_checks = {
        "id": value.try_cast("bigint") <= MAX_ID,
        "quantity": value.try_cast("smallint").isNotNull(),
        "date": value.try_cast("date").isNotNull(),
    }
    rule = when(value.isNull(), when(~spec["nullable"], "null"))
    for kind, (rule_name, pattern) in _FORMATS.items():
        is_valid = value.rlike(rf"\A{pattern}\z") & range_checks.get(kind, True)
        rule = rule.when(
            spec["kind"] == kind, when(is_valid, None).otherwise(rule_name)
        )
    return rule.when(length(value) > spec["max_length"], "length")
