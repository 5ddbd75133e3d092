"""Look up keys in a large table using predicate pushdown instead of a full scan.

Spark pushes only constants down to a Parquet scan, so the keys are first summarized as a few
integer ranges. The scan then skips every file, row group and page that lies between them.
"""

from dataclasses import dataclass
from heapq import nlargest
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

# Keys are bucketed into cells of 64 ids. Cells grow 64-fold until their count is within this limit.
MAX_CELLS = 10_000
_CELL_BITS = 6

# Capped because the scan tests every row it reads against each range.
MAX_PUSHED_SPANS = 32


@dataclass(frozen=True, eq=False)
class Keys:
    """A DataFrame of keys, with ascending integer ranges (`spans`) covering its first column."""

    rows: DataFrame
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame) -> "Keys":
        """Compute the ranges with a small Spark job, ignoring duplicates and keys with a null."""
        df, first_col = df.dropna(), df.columns[0]
        for bits in count(_CELL_BITS, _CELL_BITS):
            cell = shiftright(col(first_col).cast("long"), bits).alias("cell")
            cells = (
                df.groupBy(cell).agg(F.min(first_col), F.max(first_col)).drop("cell")
            )
            if len(bounds := cells.limit(MAX_CELLS + 1).toArrow()) <= MAX_CELLS:
                return cls(df, sorted(zip(*bounds.to_pydict().values())))

    @property
    def in_spans(self) -> Column:
        """A range predicate that covers all keys and excludes the widest gaps between them."""
        gaps = [(left[1], right[0]) for left, right in pairwise(self.spans)]
        widest_gaps = sorted(
            nlargest(MAX_PUSHED_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        gap_bounds = [
            end for gap in widest_gaps if gap[1] - gap[0] > 2**_CELL_BITS for end in gap
        ]
        bounds = (
            [self.spans[0][0], *gap_bounds, self.spans[-1][1]] if self.spans else []
        )
        predicates = [
            f"`{self.rows.columns[0]}` BETWEEN {low} AND {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
        return expr(" OR ".join(predicates) or "false")

    def pick(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match one of these keys."""
        return table.where(self.in_spans).join(
            self.rows, self.rows.columns, "left_semi"
        )
