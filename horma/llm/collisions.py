"""Near-duplicate embedding detection by collision counting on sorted random projections.

Similar unit vectors are close under almost every projection. Each projection is sorted, a window is
centred on each vector, and cosine similarity is computed only for pairs that collide in enough
windows (Huang et al., "Query-aware locality-sensitive hashing", 2015).

Collisions are counted in tiles of bounded size, with each projection quantized to one byte. A full
vector is shuffled only to the tiles where it belongs to a candidate pair.

A window covers about a third of all vectors, so counting alone is quadratic in the number of
vectors per label. When it is cheaper, vectors are first bucketed by random-hyperplane LSH and
compared only within a bucket. The `deal` column identifies the hash table and `cell` the bucket.
Both stages are calibrated to the target recall.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from horma.llm.frames import materialize_lookup_table, repartition_by_keys
from horma.llm.linking import find_duplicate_groups, union_components
from horma.llm.vectors import normalize_rows, has_direction, to_matrix
from horma.runtime import scratch_scope, settle_as_table

# Shuffling a vector to one more bucket costs about as much as counting collisions for this many pairs.
PAIRS_PER_TRIP = 2048
_QUERY_BATCH_SIZE = 128

# A unit vector's projections are standard normal, so nearly all fit in int8 at this step size.
_QUANTIZATION_STEP = 1 / 32

# Near-duplicates almost always collide in the first few hash tables and needn't be fetched for later ones.
_INITIAL_HASH_TABLES = 4

_BUCKET_KEY_COLUMNS = ["label", "dimensions", "deal", "cell"]
_TILE_KEY_COLUMNS = [*_BUCKET_KEY_COLUMNS, "low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking vectors with cosine similarity of at least `min_cosine`.

    A pair exactly at the threshold is found with probability `recall`. Collision windows extend
    `half_width` standard deviations of such a pair's projected distance in each direction. Each
    hash table uses at most `max_planes` hyperplanes; with 0, collisions are counted for all pairs.
    """

    min_cosine: float
    recall: float = 0.9999
    projections: int = 48
    half_width: float = 1.5
    max_planes: int = 30
    block_rows: int = 2048
    seed: int = 0

    @property
    def reach(self) -> int:
        """The window radius in quantization steps, rounded up so quantization loses no collisions."""
        return (
            math.floor(
                self.half_width
                * math.sqrt(2 - 2 * self.min_cosine)
                / _QUANTIZATION_STEP
            )
            + 1
        )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        p_collision = math.erf(self.half_width / math.sqrt(2))
        trials = self.projections
        pmf = (
            math.comb(trials, n) * p_collision**n * (1 - p_collision) ** (trials - n)
            for n in range(trials)
        )
        return sum(miss_rate <= (1 - self.recall) / 2 for miss_rate in accumulate(pmf))

    def deals(self, num_planes: int) -> int:
        """Return the number of hash tables needed to stay within half of the false-negative budget."""
        p_same_bucket = (1 - math.acos(self.min_cosine) / math.pi) ** num_planes
        if p_same_bucket == 1:
            return 1
        return math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_bucket))


def embedding_duplicates(
    embeddings: DataFrame, closeness: SimilarityConfig
) -> DataFrame:
    """Group (vec_id, embedding, label) rows into connected components of near-duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Vectors are linked if
    they have the same label and dimension and a double-precision cosine similarity of at least
    `min_cosine`. `n_links` counts the other directly linked rows, including duplicates.
    `component_id` is the smallest ID in the component, and the vector with that ID is kept. Rows
    with the same ID belong to the same component.

    A row has no links if its label is null, or its vector is null, zero, or contains a null or
    non-finite value. A row with a null ID has no links or component and is kept. Other columns are
    ignored, and empty input returns no rows.
    """
    is_valid = has_direction("embedding") & expr(
        "label IS NOT NULL AND vec_id IS NOT NULL"
    )
    fingerprint = struct(
        *(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1))
    )
    dedup_key = when(is_valid, fingerprint).alias("copy_of")
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", dedup_key
    )
    with scratch_scope() as materialize_result:
        points = settle_as_table(
            rows.dropna()
            .groupBy("copy_of", "label", size("embedding").alias("dimensions"))
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                any_value("embedding").alias("embedding"),
            )
        )
        matches = settle_as_table(
            _search(_assign_lsh_buckets(points, closeness), closeness)
        )
        duplicate_counts = points.select(
            "copy_of", "node", (col("copies") - 1).alias("links")
        )
        link_counts = (
            duplicate_counts.unionByName(matches.drop("root"))
            .groupBy("copy_of", "node")
            .agg(F.sum("links").alias("links"))
        )
        rows_with_counts = settle_as_table(
            rows.join(settle_as_table(link_counts), "copy_of", "left").select(
                "vec_id", "node", "links"
            )
        )
        duplicate_edges = rows_with_counts.where("vec_id != node").select(
            "vec_id", "node"
        )
        groups = find_duplicate_groups(
            duplicate_edges.union(matches.select("node", "root"))
        )
        component = coalesce("component", "vec_id")
        return materialize_result(
            rows_with_counts.join(
                groups.withColumnRenamed("node", "vec_id"), "vec_id", "left"
            ).select(
                "vec_id",
                zeroifnull("links").alias("n_links"),
                component.alias("component_id"),
                col("vec_id").eqNullSafe(component).alias("kept"),
            )
        )


def _assign_lsh_buckets(points: DataFrame, closeness: SimilarityConfig) -> DataFrame:
    """Add `projections` and one bucket per hash table, using the lowest-cost hyperplane count."""

    def estimate_cost(num_planes: int) -> Column:
        return closeness.deals(num_planes) * (
            col("count") / 2 ** (num_planes + 1) + PAIRS_PER_TRIP
        )

    costs = array(
        [estimate_cost(num_planes) for num_planes in range(closeness.max_planes + 1)]
    )
    best_num_planes = (array_position(costs, array_min(costs)) - 1).alias("planes")
    planes_by_label = (
        points.groupBy("label", "dimensions")
        .count()
        .select("label", "dimensions", best_num_planes)
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = pa.table(batch).group_by(["dimensions", "planes"]).aggregate([])
            for dimensions, num_planes in zip(*shapes.to_pydict().values()):
                group = batch.filter(
                    pc.and_(
                        pc.equal(batch["dimensions"], dimensions),
                        pc.equal(batch["planes"], num_planes),
                    )
                )
                vectors = normalize_rows(to_matrix(group["embedding"]))
                rng = np.random.default_rng([closeness.seed, 1])
                normals = rng.standard_normal(
                    (closeness.deals(num_planes), dimensions, num_planes)
                )
                buckets = np.transpose(
                    [
                        (vectors @ table_normals > 0) @ 2 ** np.arange(num_planes)
                        for table_normals in normals
                    ]
                )
                group = group.append_column(
                    "cells", pa.array(list(buckets), pa.list_(pa.int32()))
                )
                yield group.append_column(
                    "projections", _compute_projections(vectors, closeness)
                )

    points_with_planes = points.join(
        materialize_lookup_table(planes_by_label), ["label", "dimensions"]
    )
    schema = points_with_planes.selectExpr(
        "*", "null::ARRAY<INT> cells", "null::BINARY projections"
    ).schema
    return settle_as_table(points_with_planes.mapInArrow(hash_batches, schema))


def _compute_projections(vectors: np.ndarray, closeness: SimilarityConfig) -> pa.Array:
    rng = np.random.default_rng([closeness.seed, 0])
    projected = (
        vectors @ rng.standard_normal((closeness.projections, vectors.shape[1])).T
    )
    quantized = np.floor(projected / _QUANTIZATION_STEP).clip(-128, 127).astype(np.int8)
    return pa.array([row.tobytes() for row in quantized], pa.binary())


def _search(points: DataFrame, closeness: SimilarityConfig) -> DataFrame:
    """Return each linked point's `links` count and component `root` within each tile.

    Large buckets are split into blocks, and each pair of blocks forms a tile.
    """

    def apply_per_tile(
        df: DataFrame, func: Callable, output_template: DataFrame
    ) -> DataFrame:
        tiles = repartition_by_keys(df, *_TILE_KEY_COLUMNS).groupBy(_TILE_KEY_COLUMNS)
        return tiles.applyInArrow(
            lambda tile: func(tile, closeness), output_template.schema
        )

    bucket_entries = points.select("*", posexplode("cells").alias("deal", "cell"))
    bucket_sizes = (
        bucket_entries.groupBy(_BUCKET_KEY_COLUMNS).count().where("count > 1")
    )
    num_blocks = ceil(col("count") / closeness.block_rows)
    tile_entries = (
        bucket_entries.join(materialize_lookup_table(bucket_sizes), _BUCKET_KEY_COLUMNS)
        .withColumns(
            {
                "cells": F.slice("cells", 1, least("deal", lit(_INITIAL_HASH_TABLES))),
                "block": pmod(xxhash64("copy_of"), num_blocks),
                "partner": explode(sequence(lit(0), num_blocks - 1)),
            }
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_TILE_KEY_COLUMNS, "block", "copy_of", "cells", "projections")
    )
    candidates = settle_as_table(
        apply_per_tile(
            tile_entries, _screen_tile, tile_entries.drop("cells", "projections")
        )
    )
    candidate_vectors = candidates.join(points.drop("label", "dimensions"), "copy_of")
    link_template = points.selectExpr(
        "copy_of", "node", "node AS root", "node AS links"
    )
    return apply_per_tile(
        candidate_vectors.withColumn("cells", F.slice("cells", 1, "deal")),
        _link_tile,
        link_template,
    )


def _screen_tile(tile: pa.Table, closeness: SimilarityConfig) -> pa.Table:
    """Filter a tile to the points that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for queries, targets, pair_mask in _iter_candidate_pairs(tile, closeness):
        is_candidate[queries[pair_mask.any(axis=1)]] = is_candidate[
            targets[pair_mask.any(axis=0)]
        ] = True
    return tile.drop_columns(["cells", "projections"]).filter(is_candidate)


def _link_tile(tile: pa.Table, closeness: SimilarityConfig) -> pa.Table:
    vectors = normalize_rows(to_matrix(tile["embedding"]))
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, targets, pair_mask in _iter_candidate_pairs(tile, closeness):
        pair_mask &= vectors[queries] @ vectors[targets].T >= closeness.min_cosine
        link_counts[queries] += pair_mask @ copies[targets]
        link_counts[targets] += copies[queries] @ pair_mask
        query_indices, target_indices = np.nonzero(
            pair_mask & (roots[queries, None] != roots[targets])
        )
        union_components(roots, queries[query_indices], targets[target_indices])

    columns = {
        "copy_of": tile["copy_of"],
        "node": tile["node"],
        "root": tile["node"].take(roots),
    }
    return pa.table(columns | {"links": link_counts}).filter(link_counts > 0)


def _iter_candidate_pairs(
    tile: pa.Table, closeness: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, target indices, candidate pair mask).

    Targets are the points that meet the collision threshold with any query in the batch. Each pair
    is emitted once, for the first hash table in which it shares a bucket.
    """
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    queries = np.flatnonzero(block == low)
    targets = np.flatnonzero(block == high)
    quantized = np.frombuffer(b"".join(tile["projections"].to_pylist()), np.int8)
    rank_dtype = np.min_scalar_type(len(targets))
    min_collisions = closeness.min_collisions
    windows = []
    for projection in quantized.reshape(len(tile), -1).T.astype(np.int16):
        order = np.argsort(projection[targets], kind="stable")
        bounds = [
            projection[queries] - closeness.reach,
            projection[queries] + closeness.reach + 1,
        ]
        window_start, window_end = np.searchsorted(
            projection[targets[order]], bounds
        ).astype(rank_dtype)
        windows.append(
            (
                np.argsort(order).astype(rank_dtype),
                window_start[:, None],
                (window_end - window_start)[:, None],
            )
        )

    previous_buckets = to_matrix(tile["cells"], np.int32)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        collisions = np.zeros(
            (len(queries[batch]), len(targets)), np.min_scalar_type(len(windows))
        )
        for ranks, window_start, width in windows:
            # Unsigned subtraction wraps around, so ranks before the window also fail this check.
            collisions += (ranks - window_start[batch] < width[batch]).view(np.uint8)
        pair_mask = collisions >= min_collisions
        if low == high:
            pair_mask &= queries[batch, None] < targets
        target_mask = pair_mask.any(axis=0)
        pair_mask = pair_mask[:, target_mask]
        for buckets in previous_buckets.T:
            pair_mask &= buckets[queries[batch], None] != buckets[targets[target_mask]]
        yield queries[batch], targets[target_mask], pair_mask
