"""Business calendar helpers. Reports take an explicit as-of date and never use the system clock."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, lit, month, substring, trunc, year

# The last day of the latest closed business year, and the default as-of date for every report.
CLOSING_DATE = date(2025, 12, 31)

HALF_YEAR_DAYS = 180
INACTIVITY_DAYS = 90


def is_newer_than(column: str, days: int, as_of: date) -> Column:
    """Check whether a date is less than `days` days old or in the future.

    Uses a plain comparison to allow Parquet predicate pushdown.
    """
    return col(column) > lit(as_of - timedelta(days=days))


def is_on_or_before(column: str, as_of: date) -> Column:
    return col(column) <= lit(as_of)


def month_start(column: str) -> Column:
    return trunc(column, "month")


def month_label(column: str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(col(column).cast("string"), 1, 7)


def age_in_years(birth_date: str, as_of: date) -> Column:
    birth_month_day = month(birth_date) * 100 + dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")
