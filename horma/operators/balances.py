"""Running balances computed from deltas and occasional resets to an absolute value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, zeroifnull

from horma.operators.ordered import Order, group_ordered, last_non_null, total


def chain_balances(movements: DataFrame, key_col: str, order: Order) -> DataFrame:
    """Add the running balance per key `before` and `after` each movement.

    Each movement has its key's `opening` balance and a `delta`. A non-null value in the optional
    `set_to` column resets the balance instead. A reset is equivalent to adjusting the opening
    balance, so a single running sum of the deltas covers the whole history.
    """
    delta = zeroifnull("delta")
    prior_sum = col("_added")
    history = group_ordered(movements, [key_col], order).with_preceding(
        _added=total(delta)
    )
    if "set_to" in movements.columns:
        history = history.with_preceding(
            _reopened=last_non_null(col("set_to") - prior_sum - delta)
        )
        before = coalesce("_reopened", "opening") + prior_sum
        after = coalesce("set_to", before + delta)
    else:
        before = col("opening") + prior_sum
        after = before + delta
    return history.rows.withColumns({"before": before, "after": after}).drop(
        "_added", "_reopened"
    )
