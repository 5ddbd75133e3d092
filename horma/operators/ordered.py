"""Running aggregates, ranks and row numbers that tolerate skewed groups.

A plain window sends a whole group to one task, which only works while no group is large. Otherwise
the rows are range-partitioned by (group, order) into slices, so a group that holds a third of a
table is spread over a third of the tasks. Each slice is aggregated independently and then combined
with its group's carry-over from earlier slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from horma.runtime import settle

# A group is large if its row count exceeds both this threshold and the average rows per task.
SMALL_GROUP_ROWS = 5_000

_SLICE = "_slice"
_POSITION = "_place"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1

Order = Sequence[Column | str]


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A value and how to aggregate it over a window, over a slice, and across partial results."""

    value: Column
    along_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is zero before the first value."""
    return RunningAggregate(
        value, F.sum, F.sum, lambda *parts: sum(map(zeroifnull, parts))
    )


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null before the first value."""
    return RunningAggregate(value, F.max, F.max, greatest)


def last_non_null(value: Column) -> RunningAggregate:
    """Return a running last non-null value, which is null before the first one."""
    return RunningAggregate(
        value,
        partial(last, ignorenulls=True),
        lambda column: max_by(column, when(column.isNotNull(), col(_POSITION))),
        lambda earlier, later: coalesce(later, earlier),
    )


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows ordered within groups. Create with `group_ordered` and read the result from `rows`."""

    table: DataFrame
    keys: list[str]
    order: Order
    is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self.table.drop(_SLICE, _POSITION)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, table=self.table.where(condition))

    def with_preceding(self, **aggs: RunningAggregate) -> "OrderedGroups":
        """Add a column per aggregate, over the preceding rows. The order must have no ties."""
        preceding_window = _preceding_rows(self._window(self.keys))
        columns = {
            name: agg.combine(
                col(name), agg.along_window(agg.value).over(preceding_window)
            )
            for name, agg in aggs.items()
        }
        return replace(
            self, table=self._with_carried(self.keys, aggs).withColumns(columns)
        )

    def with_rank(self, name: str, within: Sequence[str] = ()) -> "OrderedGroups":
        """Add a rank column, partitioned by the group keys and `within`. Ties share a rank."""
        keys = [*self.keys, *within]
        rank = zeroifnull(name) + F.rank().over(self._window(keys))
        df = self._with_carried(keys, {name: total(lit(1).cast("bigint"))})
        return replace(self, table=df.withColumn(name, rank))

    def _window(self, keys: list[str]) -> WindowSpec:
        partition_cols = [_SLICE, *keys] if _SLICE in self.table.columns else keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _with_carried(
        self, keys: list[str], aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Add each aggregate over the group's earlier slices, or null if there are none."""
        if not self.is_sliced:
            null_cols = {
                name: when(lit(False), agg.value) for name, agg in aggs.items()
            }
            return self.table.withColumns(null_cols)
        window = _preceding_rows(Window.partitionBy(*keys).orderBy(_SLICE))
        running = {
            name: agg.along_window(col(name)).over(window) for name, agg in aggs.items()
        }
        carry_over = (
            self.table.groupBy(_SLICE, *keys)
            .agg(*[agg.over_slice(agg.value).alias(name) for name, agg in aggs.items()])
            .withColumns({**running, "_continues": count("*").over(window) > 0})
            .where("_continues")
            .drop("_continues")
        )
        if keys == self.keys:
            # Safe to broadcast: only a slice's first group can carry over, so at most one row each.
            carry_over = broadcast(carry_over)
        return self.table.join(carry_over, [_SLICE, *keys], "left")


def group_ordered(df: DataFrame, keys: Sequence[str], order: Order) -> OrderedGroups:
    """Group rows by `keys`, which must not be null, and sort each group by `order`."""
    if keys and not _has_large_group(df := settle(df), keys):
        return OrderedGroups(df, list(keys), order, is_sliced=False)
    sliced, num_slices = _slice(df, [*keys, *order])
    return OrderedGroups(sliced, list(keys), order, is_sliced=num_slices > 1)


def number_rows(df: DataFrame, name: str, order: Order, after: int = 0) -> DataFrame:
    """Add consecutive ids in `order`, starting at `after + 1`."""
    sliced, num_slices = _slice(df, order)
    sizes = dict(sliced.groupBy(_SLICE).count().collect()) if num_slices > 1 else {}
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(num_slices)), initial=after + 1)
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(_SLICE)]
    numbered = sliced.withColumn(
        name, offset + col(_POSITION).bitwiseAND(_POSITION_MASK)
    )
    return numbered.drop(_SLICE, _POSITION)


def _has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = greatest(F.sum("count") / num_partitions, lit(SMALL_GROUP_ROWS))
    return bool(df.groupBy(*keys).count().agg(F.max("count") > threshold).first()[0])


def _slice(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Range-partition by `order`; return the rows with slice id and position, and the slice count.

    The result is materialized immediately because Spark samples the range bounds, so recomputing
    it could partition the rows differently.
    """
    sliced = settle(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    return sliced, sum(
        last_row[_SLICE] + 1 for last_row in sliced.select(_SLICE).tail(1)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
