"""Nearest neighbours by inner product, from a forest of sorted hash strings.

Each tree is a sorted array of long hyperplane hashes, so the rows that share a prefix with a query
are a range of it (Bawa et al., "LSH Forest", 2005). A search descends to the longest prefix matched
in any tree, and ascends all trees together. It stops once a row nearer than those found would have
turned up with the wanted probability (Aumüller et al., "PUFFINN", 2019), so hard queries get more
candidates than easy ones.

The rows are sorted by one more hash string and cut into shards. Each shard's forest is built once
and stored, and the queries stream past it. A query first visits the shard where its own string
lies, which gives it a score to beat. It then goes only to the shards whose common prefix is near
enough to its string for a better row to lie there, and stops early in those that hold none.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    hypot,
    least,
    lit,
    log,
    row_number,
    try_divide,
    zeroifnull,
)

from horma.llm.frames import materialize_lookup_table, repartition_by_keys
from horma.llm.vectors import normalize_rows, has_direction, to_matrix
from horma.operators.ordered import group_ordered, total
from horma.operators.rows import union_by_name
from horma.runtime import settle_as_table

HASH_BITS = 32

# Of the neighbours that may be missed, this share is left to skipped shards.
ROUTING_SHARE = 0.2

_ROWS_PER_BATCH = 1024
_SHARD_KEYS = ["dimensions", "shard"]


@dataclass(frozen=True)
class SearchConfig:
    """Find `k` neighbours, each of the true ones with a probability of at least `recall`."""

    k: int
    recall: float = 0.95
    trees: int = 64
    shard_rows: int = 16_384
    seed: int = 0


class Query(NamedTuple):
    id: int
    vector: np.ndarray
    strings: np.ndarray
    floor: float = -math.inf


def nearest_neighbors(
    rows: DataFrame, queries: DataFrame, search: SearchConfig
) -> DataFrame:
    """The `rows` of largest inner product for each of the `queries`; both (vec_id, embedding).

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the inner product in double precision.
    Ties go to the smaller id. A query's candidates are all rows of its length but the one with its
    own id; if there are fewer than `k`, it gets them all. A vector takes no part if it has no id,
    is null or zero, or holds a null or a non-finite number. Of vectors that share an id, the least
    counts. Other columns are ignored, and no rows or no queries give no rows.
    """
    sides = {True: _clean_vectors(rows), False: _clean_vectors(queries)}
    both = union_by_name(
        side.withColumn("is_row", lit(is_row)) for is_row, side in sides.items()
    )
    routed = both.withColumn("route", _routing_hash(search.seed))
    ranked = group_ordered(routed, ["dimensions"], ["route", "vec_id", desc("is_row")])
    rows_so_far = col("rows_before") + col("is_row").cast("long")
    placed = settle_as_table(
        ranked.with_preceding(
            rows_before=total(col("is_row").cast("long"))
        ).rows.withColumn(
            "shard", F.floor(greatest(rows_so_far - 1, lit(0)) / search.shard_rows)
        ),
        partition_by="is_row",
    )
    forests = settle_as_table(
        repartition_by_keys(placed.where("is_row"), *_SHARD_KEYS)
        .groupBy(_SHARD_KEYS)
        .applyInArrow(
            lambda shard: _build_forest(shard, search),
            "dimensions long, shard long, prefix long, bits long, longest double, forest binary",
        ),
        maxRecordsPerFile=1,
    )

    def best(found: DataFrame) -> DataFrame:
        nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(nearest_first).alias("rank")
        return found.select("query_id", rank, "vec_id", "score").where(
            col("rank") <= search.k
        )

    shards = materialize_lookup_table(forests.drop("forest"))
    asking = placed.where("NOT is_row").join(shards, _SHARD_KEYS, "left_semi")
    at_home = _visit(forests, asking.withColumn("floor", lit(-math.inf)), search)
    at_home = settle_as_table(best(at_home))
    floors = at_home.where(col("rank") == search.k).selectExpr(
        "query_id vec_id", "score floor"
    )
    travelling = (
        asking.join(floors, "vec_id", "left")
        .fillna({"floor": -math.inf})
        .withColumn("length", aggregate("embedding", lit(0.0), hypot))
        .withColumnRenamed("shard", "home")
        .join(shards, "dimensions")
        .where((col("shard") != col("home")) & ~_can_prune_shard(search))
    )
    return best(_visit(forests, travelling, search).union(at_home.drop("rank")))


class Forest:
    """The index of one shard.

    One more coordinate brings all rows to the length of the longest, so that a larger inner product
    is a smaller angle (Neyshabur and Srebro, 2015). The trees lie end to end in one array, told
    apart by the bits above the hash string.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        search: SearchConfig,
        trees: np.ndarray | None = None,
    ):
        """`trees` are the sorted strings and their rows, if they were worked out before."""
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self._planes = np.random.default_rng(search.seed).standard_normal(
            (vectors.shape[1] + 1, search.trees * HASH_BITS), np.float32
        )
        scaled = vectors / self.longest
        self._rough = scaled.astype(np.float32)
        if trees is None:
            strings = self._strings(
                scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
            ).T
            order = np.argsort(strings, axis=1)
            trees = np.array(
                [np.take_along_axis(strings, order, axis=1), order], np.uint32
            )
        self._trees = trees
        self._sorted = (self._tree_marks[:, None] | trees[0]).ravel()
        self._rows = trees[1].ravel()

    def pack(self) -> bytes:
        np.savez(packed := io.BytesIO(), self._ids, self._vectors, self._trees)
        return packed.getvalue()

    @classmethod
    def unpack(cls, packed: bytes, search: SearchConfig) -> "Forest":
        ids, vectors, trees = np.load(io.BytesIO(packed)).values()
        return cls(ids, vectors, search, trees)

    def strings_of(self, queries: np.ndarray) -> np.ndarray:
        return self._strings(normalize_rows(queries), np.zeros(len(queries)))

    def nearest(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """The ids and exact scores of the best candidates that reach the query's floor."""
        rows, cosines = self.candidates(query)
        rounding = 2 * (len(query.vector) + 2) * np.finfo(np.float32).eps
        rows = rows[cosines >= self._kth_best(cosines) - rounding]
        # Unlike a matrix product, this sums every row in the same order, so equal rows tie.
        ids = self._ids[rows]
        scores = np.einsum("ij,j->i", self._vectors[rows], query.vector)
        best = np.lexsort((ids, -scores))[: self._search.k]
        best = best[scores[best] >= query.floor]
        return ids[best], scores[best]

    def candidates(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """The rows that the ascent has met when it may stop, and their single-precision cosines."""
        length = np.linalg.norm(query.vector)
        direction = (query.vector / length).astype(np.float32)
        unseen = self._ids != query.id
        rows = np.zeros(0, int)
        cosines = np.zeros(0, np.float32)
        first = end = self._sorted.searchsorted(query.strings)
        for depth in range(self._descend(query.strings, first), -1, -1):
            span = 1 << (HASH_BITS - depth)
            lowest = query.strings // span * span
            wider_first, wider_end = self._sorted.searchsorted([lowest, lowest + span])
            met = np.zeros(len(unseen), bool)
            met[
                self._rows_in(
                    np.hstack([wider_first, end]), np.hstack([first, wider_end])
                )
            ] = True
            first, end = wider_first, wider_end

            (new,) = (met & unseen).nonzero()
            unseen[new] = False
            rows = np.concatenate([rows, new])
            cosines = np.concatenate(
                [cosines, self._rough.take(new, axis=0) @ direction]
            )
            to_beat = max(self._kth_best(cosines), query.floor / length / self.longest)
            if self._is_sure(to_beat, depth):
                break
        return rows, cosines

    @property
    def _tree_marks(self) -> np.ndarray:
        return np.arange(self._search.trees, dtype=np.uint64) << HASH_BITS

    def _strings(self, vectors: np.ndarray, lift: np.ndarray) -> np.ndarray:
        lifted = np.column_stack([vectors, lift]).astype(np.float32)
        bits = [
            np.packbits(lifted[at : at + _ROWS_PER_BATCH] @ self._planes > 0, axis=1)
            for at in range(0, len(lifted), _ROWS_PER_BATCH)
        ]
        return self._tree_marks | np.concatenate(bits).view(f">u{HASH_BITS // 8}")

    def _descend(self, strings: np.ndarray, places: np.ndarray) -> int:
        """The longest prefix that `k` entries share with the strings, besides the query's own.

        A string's longest matches lie right beside its place in the sorted array.
        """
        k = self._search.k
        needed = self._search.k + self._search.trees
        beside = self._sorted.take(
            places + np.arange(-k - 1, k + 1)[:, None], mode="clip"
        )
        differences = np.partition(beside ^ strings, needed - 1, axis=None)
        return max(0, HASH_BITS - int(differences[needed - 1]).bit_length())

    def _kth_best(self, cosines: np.ndarray) -> float:
        k = self._search.k
        return np.partition(cosines, -k)[-k] if len(cosines) >= k else -math.inf

    def _rows_in(self, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - firsts
        return self._rows[
            np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        ]

    def _is_sure(self, cosine: float, depth: int) -> bool:
        """Whether a row at this angle or nearer very likely shares `depth` bits in some tree."""
        same_bit = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        allowed = (1 - self._search.recall) * (1 - ROUTING_SHARE)
        return (1 - same_bit**depth) ** self._search.trees <= allowed


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.where(col("vec_id").isNotNull() & has_direction("embedding"))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding").cast("long"))
    )


def _routing_hash(seed: int) -> Column:
    """The hash string of each `embedding`'s direction, by hyperplanes that no tree uses."""

    @arrow_udf("long")
    def route(vectors: pa.Array) -> pa.Array:
        routes = np.zeros(len(vectors), np.int64)
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            planes = np.random.default_rng([seed, 1]).standard_normal((size, HASH_BITS))
            sides = (
                normalize_rows(to_matrix(vectors.filter(sizes == size))) @ planes > 0
            )
            routes[sizes == size] = sides @ 2 ** np.arange(HASH_BITS)
        return pa.array(routes)

    return route("embedding")


def _build_forest(shard: pa.Table, search: SearchConfig) -> pa.Table:
    """A shard's forest, with the `prefix` of so many `bits` that all its routes share."""
    forest = Forest(shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]), search)
    routes = shard["route"].to_numpy()
    free_bits = int(routes.min() ^ routes.max()).bit_length()
    entry = {
        **shard.select(_SHARD_KEYS).slice(0, 1).to_pylist()[0],
        "prefix": routes[0] >> free_bits,
        "bits": HASH_BITS - free_bits,
        "longest": forest.longest,
        "forest": forest.pack(),
    }
    return pa.Table.from_pylist([entry])


def _can_prune_shard(search: SearchConfig) -> Column:
    """Whether a row that beats the query's floor would hardly differ from it in so many bits.

    Each bit differs with a chance of the angle over pi, so Chernoff's bound applies.
    """
    cosine = try_divide(col("floor") / col("length"), "longest")
    chance = greatest(acos(least(cosine, lit(1.0))) / math.pi, lit(1e-6))
    share = expr(
        f"try_divide(bit_count(shiftright(route, {HASH_BITS} - bits) ^ prefix), bits)"
    )
    divergence = sum(
        zeroifnull(seen * log(try_divide(seen, expected)))
        for seen, expected in ((share, chance), (1 - share, 1 - chance))
    )
    is_unlikely = exp(-col("bits") * divergence) < (1 - search.recall) * ROUTING_SHARE
    return coalesce((cosine > 0) & (share > chance) & is_unlikely, lit(False))


def _visit(forests: DataFrame, queries: DataFrame, search: SearchConfig) -> DataFrame:
    """Let each shard's `queries` stream past its forest, which sorts before them."""
    visitors = queries.select(*_SHARD_KEYS, "vec_id", "embedding", "floor")
    return (
        repartition_by_keys(
            union_by_name([forests.select(*_SHARD_KEYS, "forest"), visitors]),
            *_SHARD_KEYS,
        )
        .sortWithinPartitions(*_SHARD_KEYS, "vec_id")
        .mapInArrow(
            partial(_answer, search), "query_id long, vec_id long, score double"
        )
    )


def _answer(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(batch["forest"].is_valid())
        for start, stop in zip([-1, *starts], [*starts, len(batch)]):
            if start >= 0:
                forest = Forest.unpack(batch["forest"][start].as_py(), search)
            if block := batch[start + 1 : stop]:
                yield _search_block(forest, block)


def _search_block(forest: Forest, block: pa.RecordBatch) -> pa.RecordBatch:
    vectors, found = to_matrix(block["embedding"]), []
    ids = block["vec_id"].to_numpy()
    floors = block["floor"].to_numpy()
    for query in map(Query, ids, vectors, forest.strings_of(vectors), floors):
        neighbors, scores = forest.nearest(query)
        found.append((np.full(len(neighbors), query.id), neighbors, scores))
    return pa.record_batch(
        [*map(np.concatenate, zip(*found))], ["query_id", "vec_id", "score"]
    )
