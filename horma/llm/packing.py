"""Pack token pieces into fixed-length sequences with little padding.

Only the length histogram is collected to the driver, where `packing_plan` builds the plan. Each
piece is then assigned a position in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from horma.llm.frames import merge_result_columns, materialize_lookup_table
from horma.llm.packing_plan import Recipe, select_fullest_sequences, plan_packing
from horma.llm.tokens import ID_TYPE
from horma.runtime import settle_as_table

# Each length is salted into similarly sized buckets (lanes) to avoid skew when ranking.
MAX_LANES = 250_000
MIN_LANE_ROWS = 64


class _Slot(NamedTuple):
    """A span of `room` tokens at `offset` in each of a range of consecutive sequences.

    Pieces of `length` are concatenated in rank order, and their tokens fill the spans starting at
    `first_token`. Pieces ranked below `first_rank` belong to other slots.
    """

    length: int
    first_rank: int
    first_token: int
    first_sequence: int
    sequences: int
    offset: int
    room: int


def pack_pieces(pieces: DataFrame, window: int, max_padding: float = 1.0) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, replacing any existing columns of those names.

    Raises ValueError if a `length` is null or outside [1, `window`]. Sequences are numbered from 0
    and filled contiguously from offset 0. Duplicate rows are packed separately, the result is
    deterministic, and empty input returns no rows.

    Pieces longer than half a window need padding if there are too few short pieces to pair with.
    If the padding fraction would exceed `max_padding`, the emptiest sequences are dropped and their
    pieces are split to fill the others. Each part gets its own `start`, `length` and `ids`.
    """
    parts, has_splits = _place_pieces(pieces, window, max_padding)
    overrides = _slice_piece_columns(col("piece.ids")) if has_splits else {}
    return _parts_to_pieces(parts, pieces.columns, overrides)


def pack_checksums(
    docs: DataFrame,
    tokenize: Callable[[DataFrame], DataFrame],
    window: int,
    max_padding: float,
) -> DataFrame:
    """Pack `tokenize(docs)` like `pack_pieces`, replacing each piece's `ids` with their CRC-32.

    Token ids are only stored or shuffled for pieces that are split, and only the documents
    containing those pieces are tokenized a second time.
    """
    pieces = tokenize(docs).withColumn("ids", crc32("ids"))
    parts, has_splits = _place_pieces(pieces, window, max_padding)
    if not has_splits:
        return _parts_to_pieces(parts, pieces.columns, {})

    parts = settle_as_table(parts)
    is_split = col("length") < col("piece.length")
    doc_ids = materialize_lookup_table(
        parts.where(is_split).select("piece.doc_id").distinct()
    )
    retokenized = tokenize(
        docs.join(doc_ids, docs.doc_id.eqNullSafe(doc_ids.doc_id), "left_semi")
    )
    join_key = struct(retokenized.columns).withField("ids", crc32("ids")).alias("piece")
    with_ids = parts.where(is_split).join(
        retokenized.select(join_key, "ids").distinct(), "piece"
    )
    split_pieces = _parts_to_pieces(
        with_ids, pieces.columns, _slice_piece_columns(col("ids"))
    )
    unsplit_pieces = _parts_to_pieces(parts.where(~is_split), pieces.columns, {})
    return unsplit_pieces.unionByName(split_pieces.withColumn("ids", crc32("ids")))


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Build training rows with `sequence_id`, `ids` padded to `window`, and `pieces` metadata."""
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _place_pieces(
    pieces: DataFrame, window: int, max_padding: float
) -> tuple[DataFrame, bool]:
    """Plan the packing and return the `_split_into_parts` rows and whether any piece was split."""
    row = struct("*")
    materialized = settle_as_table(
        pieces.select(
            row.alias("piece"),
            xxhash64(row).alias("ticket"),
            col("length").cast("long"),
        )
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}.")

    unsplit_plan = plan_packing(histogram, window)
    plan = select_fullest_sequences(unsplit_plan, window, max_padding)
    return (
        _split_into_parts(
            materialized, histogram, list(_build_slots(plan, histogram, window))
        ),
        plan != unsplit_plan,
    )


def _slice_piece_columns(ids: Column) -> dict[str, Column]:
    skipped = col("skipped")
    length = col("length")
    bytes_per_id = ID_TYPE.itemsize
    return {
        "start": col("piece.start") + skipped,
        "length": length,
        "ids": substring(ids, skipped * bytes_per_id + 1, length * bytes_per_id),
    }


def _parts_to_pieces(
    parts: DataFrame, columns: list[str], overrides: dict[str, Column]
) -> DataFrame:
    position_columns = {name: col(name) for name in ("sequence_id", "offset")}
    return parts.select(
        merge_result_columns("piece", columns, **overrides, **position_columns)
    )


def _split_into_parts(
    pieces: DataFrame, histogram: Mapping[int, int], slots: list[_Slot]
) -> DataFrame:
    """Explode each `piece` into a row per span it overlaps; `skipped` is the offset within it."""
    # Safe to broadcast: there are at most a few slots per length, regardless of the piece count.
    schema = pa.schema(dict.fromkeys(_Slot._fields, pa.int64()))
    slot_table = pa.Table.from_pylist([slot._asdict() for slot in slots], schema)
    span_indices = "sequence(greatest(head DIV room, 0), least((tail - 1) DIV room, sequences - 1))"
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(pieces.sparkSession.createDataFrame(slot_table)), "length")
        .withColumn("head", expr("rank * length - first_token"))
        .withColumn("tail", expr("head + length"))
        .where("rank >= first_rank AND tail > 0 AND head < room * sequences")
        .withColumn("turn", explode(expr(span_indices)))
        .withColumn("begin", expr("greatest(head, turn * room)"))
        .selectExpr(
            "piece",
            "begin - head AS skipped",
            "least(tail, (turn + 1) * room) - begin AS length",
            "first_sequence + turn AS sequence_id",
            "offset + begin - turn * room AS offset",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces of each length from 0, as the position in a lane plus that lane's offset."""
    rows_per_lane = max(MIN_LANE_ROWS, ceil(sum(histogram.values()) / MAX_LANES))
    lengths = range(max(histogram, default=0) + 1)
    lanes_per_length = [
        histogram.get(length, 0) // rows_per_lane + 1 for length in lengths
    ]
    num_lanes = from_json(lit(str(lanes_per_length)), "array<int>")[col("length")]
    salted = pieces.withColumn("lane", pmod("ticket", num_lanes))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    lane_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("earlier", running_total - col("count"))
    )
    rank_in_lane = row_number().over(
        Window.partitionBy("length", "lane").orderBy("ticket")
    )
    return salted.join(broadcast(lane_offsets), ["length", "lane"]).select(
        "piece", "length", (col("earlier") + rank_in_lane - 1).alias("rank")
    )


def _build_slots(
    plan: Mapping[Recipe, int], histogram: Mapping[int, int], window: int
) -> Iterator[_Slot]:
    """Yield a slot per recipe and length, then fill gaps with leftover pieces, largest first."""
    placed_counts = Counter()
    gaps = []
    first_sequence = 0
    for recipe, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(recipe).items():
            rank = placed_counts[length]
            capacity = per_sequence * length
            yield _Slot(
                length,
                rank,
                rank * length,
                first_sequence,
                num_sequences,
                offset,
                capacity,
            )
            placed_counts[length] += per_sequence * num_sequences
            offset += capacity
        gaps.append((window - offset, first_sequence, num_sequences))
        first_sequence += num_sequences

    gaps.sort()
    filled_tokens = 0
    for length, num_unplaced in sorted(
        (Counter(histogram) - placed_counts).items(), reverse=True
    ):
        rank = placed_counts[length]
        token = rank * length - filled_tokens
        end = (rank + num_unplaced) * length
        while token < end:
            capacity, first_sequence, num_sequences = gaps[-1]
            yield _Slot(
                length,
                rank,
                token,
                first_sequence,
                num_sequences,
                window - capacity,
                capacity,
            )
            if token + capacity * num_sequences > end:
                break
            token += capacity * num_sequences
            gaps.pop()
        filled_tokens = end - token
