"""Group duplicate pairs into connected components, shuffling as few edges as possible."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from horma.operators.components import connected_components

_BATCHES_PER_CHUNK = 100


def find_duplicate_groups(edges: DataFrame) -> DataFrame:
    """Map each `node` in the id pairs to its `component`, the lowest id connected to it.

    The lowest node of each component is omitted. Each task first collapses its local chains, which
    saves most passes over the edges.
    """
    return connected_components(
        edges.toDF("one", "other").mapInArrow(
            _collapse_to_star_edges, "one long, other long"
        )
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union `src[i]` and `dst[i]` in `roots`, which maps each index to its component's lowest."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _collapse_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(ids))
        union_components(roots, *np.split(indices, 2))
        is_child = ids != ids[roots]
        yield pa.record_batch({"one": ids[is_child], "other": ids[roots[is_child]]})
