"""Exact arithmetic for money and percentages. Division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

MONEY_TOTAL_TYPE = "decimal(20,2)"
COST_TOTAL_TYPE = "decimal(30,2)"

_OPERAND_TYPE = "decimal(28,2)"


def rounded_ratio(
    numerator: Column, divisor: Column, scale: int, precision: int = 20
) -> Column:
    """Divide two counts or amounts, rounding once, half away from zero.

    Uses integer division in half-steps, because decimal division would cause double rounding.
    """
    num_half_steps = call_function(
        "div",
        numerator.cast(_OPERAND_TYPE) * (2 * 10**scale),
        nullifzero(divisor).cast(_OPERAND_TYPE),
    )
    half_step = lit(Decimal(5).scaleb(-scale - 1))
    return (num_half_steps * half_step).cast(f"decimal({precision},{scale})")


def percent(part: Column, total: Column, scale: int = 2, precision: int = 20) -> Column:
    return rounded_ratio(part * 100, total, scale, precision)


def format_percent(value: Column) -> Column:
    """Format a decimal at its full scale with a percent sign, e.g. `9.50%`."""
    return concat(value.cast("string"), lit("%"))


def sum_or_zero(value: Column | str) -> Column:
    return zeroifnull(F.sum(value))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning zero if there are none."""
    return sum_or_zero(when(condition, value))
