"""As-of join for looking up the value in effect on a given date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import last, lit

from horma.operators.rows import union_by_name


def asof_join(
    facts: DataFrame, changes: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Add to each fact the value of its key's latest change on or before its date, or null if none.

    Both sides must have at most one row per key and date. The date range then bounds the row count
    even for a hot key, and one sort replaces a join of every fact with every earlier change.
    """
    timeline = union_by_name(
        [
            facts.withColumn("_is_fact", lit(True)),
            changes.select(key_col, date_col, value_col, lit(False).alias("_is_fact")),
        ]
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            value_col, last(value_col, ignorenulls=True).over(running_window)
        )
        .where("_is_fact")
        .drop("_is_fact")
    )
