"""Co-occurrence counts between the tokens of two vocabularies over an aligned corpus.

Every token of A is linked to every token of B in its alignment group. Duplicate ids in a group are
aggregated before pairing, so a long run of one letter costs no more than a short one.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft, when
from pyspark.sql.pandas.types import from_arrow_schema

from horma.llm.alignment import (
    LARGE_ROW_WRITE_OPTIONS,
    BATCH_BYTES,
    TOKEN_COLUMNS,
    row_bytes,
    iter_rows,
)
from horma.llm.fragments import Fragment, Tokens
from horma.llm.frames import batch_by_size, materialize_lookup_table
from horma.runtime import settle_as_table

# Each pair takes 16 bytes in the broadcast lookup table.
MAX_BROADCAST_PAIRS = 4_000_000

# Two token ids and a document's index within its batch are packed into one 64-bit key.
_ID_BITS = 21
_ID_MASK = 2**_ID_BITS - 1

_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_SUPPORT_COLUMNS = ["n_best", "count_sum"]
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["row", "doc_id", *_SUPPORT_COLUMNS, *_SIZE_COLUMNS], pa.int64())
    | {"groups_sha256": pa.string()}
)


class _Links(NamedTuple):
    """Distinct id pairs and their link counts per document in a batch, in ascending `pair` order."""

    pair: np.ndarray
    document: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, docs: Sequence[Fragment]) -> "_Links":
        joined = Fragment.join(docs)
        group_to_doc = np.repeat(
            np.arange(len(docs)), [doc.a.closes.sum() for doc in docs]
        )
        a_group, a_id, a_counts = _count_ids_per_group(joined.a)
        b_group, b_id, b_counts = _count_ids_per_group(joined.b)

        b_sizes = np.bincount(b_group)
        fanout = b_sizes[a_group]
        b_ends = np.cumsum(b_sizes)[a_group]
        a_idx = np.repeat(np.arange(len(a_id)), fanout)
        b_idx = np.arange(len(a_idx)) + (b_ends - np.cumsum(fanout))[a_idx]
        keys = (a_id << 2 * _ID_BITS | group_to_doc[a_group])[a_idx] | (
            b_id << _ID_BITS
        )[b_idx]
        extra_links = a_counts[a_idx] * b_counts[b_idx] - 1

        unique_keys, n_links = np.unique(keys, return_counts=True)
        extra_idx = np.flatnonzero(extra_links)
        np.add.at(
            n_links,
            np.searchsorted(unique_keys, keys[extra_idx]),
            extra_links[extra_idx],
        )
        return cls(unique_keys >> _ID_BITS, unique_keys & _ID_MASK, n_links)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count the `documents` that link each (`a_id`, `b_id`) pair in the output of `align_tokens`.

    `is_best` flags the pairs with the highest count for their `a_id`, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, docs in _iter_document_batches(batches):
            pairs, doc_counts = np.unique(_Links.of(docs).pair, return_counts=True)
            yield pa.record_batch({**_unpack_id_pairs(pairs), "documents": doc_counts})

    counts = settle_as_table(
        aligned.select("doc_id", *TOKEN_COLUMNS)
        .mapInArrow(count_pairs, "a_id long, b_id long, documents long")
        .groupBy("a_id", "b_id")
        .agg(F.sum("documents").alias("documents"))
    )
    max_counts = materialize_lookup_table(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    is_best = (col("documents") == col("highest")).alias("is_best")
    return counts.join(max_counts, "a_id").select("a_id", "b_id", "documents", is_best)


def summarize_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Summarize the alignment size and corpus support of each row from `align_tokens`.

    Returns `doc_id`; `n_a`, `n_b`, `n_groups` and `n_links`; `n_best`, the number of links whose
    pair is flagged `is_best` in `link_counts`; `count_sum`, that table's counts summed over the
    row's links; and the SHA-256 of its groups serialized as `a1,a2|b1;a3|b2,b3`. A row without
    tokens gets zeros and an empty string. Duplicate rows are all counted and preserved, and empty
    input yields empty output. The counts are broadcast if there are at most `max_broadcast_pairs`
    pairs; otherwise they are joined to the links, with the same result.
    """
    row_id = monotonically_increasing_id().alias("row")
    alignments = settle_as_table(
        aligned.select(row_id, "doc_id", *TOKEN_COLUMNS), **LARGE_ROW_WRITE_OPTIONS
    )
    counts = link_counts(alignments)
    if counts.count() <= max_broadcast_pairs:
        summaries = _build_summaries(alignments, _broadcast_counts(counts))
    else:
        support = _compute_support_by_join(alignments, counts)
        summaries = (
            _build_summaries(alignments, None)
            .drop(*_SUPPORT_COLUMNS)
            .join(support, "row", "left")
        )
    return summaries.fillna(0, _SUPPORT_COLUMNS).select(
        "doc_id", *_SIZE_COLUMNS, *_SUPPORT_COLUMNS, "groups_sha256"
    )


def _broadcast_counts(counts: DataFrame) -> Broadcast:
    """Broadcast the pairs in ascending order, with their counts encoded as 2 * count + is_best."""
    pair = shiftleft("a_id", _ID_BITS) + col("b_id")
    table = counts.select(
        pair, 2 * col("documents") + col("is_best").cast("long")
    ).toArrow()
    pairs, encoded_counts = (column.to_numpy() for column in table.columns)
    order = np.argsort(pairs)
    return counts.sparkSession.sparkContext.broadcast(
        (pairs[order], encoded_counts[order])
    )


def _build_summaries(alignments: DataFrame, counts: Broadcast | None) -> DataFrame:
    return alignments.mapInArrow(
        partial(_summarize_batches, counts), from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _summarize_batches(
    counts: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    formatter = _IdFormatter()
    for id_columns, docs in _iter_document_batches(batches):
        support = np.zeros((2, len(docs)), np.int64)
        if counts is not None:
            (pairs, encoded_counts), doc_links = counts.value, _Links.of(docs)
            count, is_best = np.divmod(
                encoded_counts[np.searchsorted(pairs, doc_links.pair)], 2
            )
            np.add.at(support[0], doc_links.document, doc_links.links * is_best)
            np.add.at(support[1], doc_links.document, doc_links.links * count)
        stat_columns = map(
            list, zip(*[_alignment_stats(doc, formatter) for doc in docs])
        )
        yield pa.record_batch(
            [*id_columns, *support, *stat_columns], schema=_SUMMARY_SCHEMA
        )


def _compute_support_by_join(alignments: DataFrame, counts: DataFrame) -> DataFrame:
    def extract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (row_ids, _), docs in _iter_document_batches(batches):
            doc_links = _Links.of(docs)
            link_row_ids = np.array(row_ids, np.int64)[doc_links.document]
            yield pa.record_batch(
                {
                    "row": link_row_ids,
                    **_unpack_id_pairs(doc_links.pair),
                    "links": doc_links.links,
                }
            )

    return (
        alignments.mapInArrow(
            extract_links, "row long, a_id long, b_id long, links long"
        )
        .join(counts, ["a_id", "b_id"])
        .groupBy("row")
        .agg(
            F.sum(when(col("is_best"), col("links"))).alias("n_best"),
            F.sum(col("links") * col("documents")).alias("count_sum"),
        )
    )


def _iter_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[list], list[Fragment]]]:
    """Batch documents by size and yield each batch's leading id columns and unpacked tokens."""
    token_start = -len(TOKEN_COLUMNS)
    for batch in batch_by_size(iter_rows(batches), row_bytes, BATCH_BYTES):
        id_columns = [
            list(column) for column in zip(*[row[:token_start] for row in batch])
        ]
        yield id_columns, [Fragment.unpack(*row[token_start:]) for row in batch]


def _count_ids_per_group(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, token id and occurrence count of each distinct (group, id) pair."""
    if tokens.ids.max(initial=0) > _ID_MASK:
        raise ValueError(f"Token ids must not exceed {_ID_MASK}.")
    keys, counts = np.unique(
        tokens.group_numbers << _ID_BITS | tokens.ids, return_counts=True
    )
    return keys >> _ID_BITS, keys & _ID_MASK, counts


def _unpack_id_pairs(pairs: np.ndarray) -> dict[str, np.ndarray]:
    return {"a_id": pairs >> _ID_BITS, "b_id": pairs & _ID_MASK}


class _IdFormatter:
    """Formats ids in decimal. Code 3 * id + n encodes the id followed by delimiter `MARKS[n]`."""

    MARKS = [b",", b"|", b";"]

    def __init__(self):
        self._table = np.zeros(0, np.uint64)

    def write(self, codes: np.ndarray) -> bytes:
        if codes.max() >= len(self._table):
            ids = np.arange(2 ** int(codes.max() // 3).bit_length()).astype("S7")
            self._table = np.char.add(ids[:, None], self.MARKS).ravel().view(np.uint64)
        return self._table[codes].tobytes().translate(None, b"\0")


def _alignment_stats(
    doc: Fragment, formatter: _IdFormatter
) -> tuple[int, int, int, int, str]:
    a, b = doc.a, doc.b
    if not len(a.ids):
        return 0, 0, 0, 0, ""
    sizes = np.diff([a.group_ends, b.group_ends], prepend=0)
    a_mask = np.repeat(np.tile([True, False], sizes.shape[1]), sizes.T.ravel())
    codes = np.empty(len(a_mask), np.int64)
    codes[a_mask] = 3 * a.ids + a.closes
    codes[~a_mask] = 3 * b.ids + 2 * b.closes
    digest = hashlib.sha256(formatter.write(codes)[:-1]).hexdigest()
    return len(a.ids), len(b.ids), sizes.shape[1], int(sizes[0] @ sizes[1]), digest
