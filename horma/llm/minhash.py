"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Buckets are never expanded into all their pairs or truncated:

1. Documents with identical shingle sets are collapsed into one node.
2. Buckets with the same leader (lowest node id) are merged into a bucket group. Near-duplicates
   share most of their buckets, but only a few bucket groups.
3. Each set is linked to the best leaders of its bucket groups. This connects nearly every duplicate
   cluster, regardless of size, with two comparisons per set.
4. Bucket groups that still span several components are searched in bounded-size tiles using parity
   bitmaps. For each pair of components, the best candidate pairs are verified first, followed by
   more until one links the components or none remain.

Every edge is verified against the full shingle sets.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from horma.llm.frames import materialize_lookup_table, repartition_by_keys
from horma.llm.linking import find_duplicate_groups
from horma.llm.shingles import (
    Similarity,
    difference,
    folded,
    least_difference,
    parity_bitmap,
)
from horma.runtime import scratch_scope, settle_as_table

BLOCK_BYTES = 2**18
FIRST_QUOTA = 128

_SIGNATURE_SCHEMA = pa.struct(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "halves": pa.list_(pa.int32()),
        "parity": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = pa.struct(
    dict.fromkeys(["low", "high", "differing", "one", "other"], pa.int64())
)


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to a component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept`. `component_id` is the smallest id in
    the connected component, and the document with that id is kept.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A pair is missed only if it shares
    no bucket; see `Similarity.recall`. Null or blank text matches nothing. Rows that share an id
    are one document, matched through any of their texts. A row with a null id matches nothing, has
    no component and is kept. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    with scratch_scope() as persist_result:
        signatures = settle_as_table(
            _flat_map_rows(
                texts, partial(_compute_signature, similarity), _SIGNATURE_SCHEMA
            )
        )
        unique_signatures = settle_as_table(
            signatures.dropna()
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("node"),
                *(
                    any_value(name).alias(name)
                    for name in ("n_shingles", "halves", "parity")
                ),
            )
        )
        doc_nodes = signatures.join(unique_signatures, "fingerprint").select(
            "doc_id", "node"
        )
        components = _find_components(
            texts, unique_signatures, doc_nodes.where("doc_id != node"), similarity
        )
        component = coalesce("component", "doc_id")
        return persist_result(
            signatures.join(components, col("doc_id") == col("node"), "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                col("doc_id").eqNullSafe(component).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, unchanged, with one row per non-null id."""
    duplicate_ids = (
        near_duplicates(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    unique_docs = docs.join(
        materialize_lookup_table(duplicate_ids), "doc_id", "left_anti"
    )
    shared_id_docs = docs.join(
        materialize_lookup_table(duplicate_ids.where("kept")), "doc_id", "left_semi"
    )
    deduplicated = shared_id_docs.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*")).to(
        docs.schema.toNullable()
    )


def _find_components(
    texts: DataFrame, signatures: DataFrame, copies: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each linked `node` to its connected `component`."""
    members = settle_as_table(
        _bucket_leaders(settle_as_table(_bucket_members(signatures, similarity)))
    )
    sketches = settle_as_table(
        signatures.select("node", "n_shingles", "parity").join(
            materialize_lookup_table(members.select("node").distinct()),
            "node",
            "left_semi",
        )
    )

    def verify_and_merge(edges: DataFrame, pairs: DataFrame) -> DataFrame:
        return find_duplicate_groups(
            settle_as_table(edges.union(_verify_pairs(pairs, texts, similarity)))
        )

    components = verify_and_merge(
        copies, settle_as_table(_pair_with_leaders(members, sketches, similarity))
    )
    pending_sketches = settle_as_table(_with_component(sketches, components))
    quota = FIRST_QUOTA
    while not (
        candidates := _prospects(members, pending_sketches, similarity, quota)
    ).isEmpty():
        components = verify_and_merge(components, candidates)
        endpoints = candidates.where(col("rank") == FIRST_QUOTA).unpivot(
            ["low", "high"], ["one", "other"], "end", "node"
        )
        unresolved = settle_as_table(
            _with_component(endpoints, components)
            .groupBy("low", "high")
            .agg(collect_set("component").alias("components"))
            .where(F.size("components") > 1)
            .select(explode("components").alias("component"))
        )
        if unresolved.isEmpty():
            break
        updated_sketches = _with_component(sketches, components)
        pending_sketches = settle_as_table(
            updated_sketches.join(unresolved, "component", "left_semi")
        )
        quota *= FIRST_QUOTA
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component = coalesce("component", "node")
    return df.join(components, "node", "left").withColumn("component", component)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], row: pa.StructType
) -> DataFrame:
    """Call `func` with each input row's values and flatten the results into the `row` schema."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                [scalar.as_py() for scalar in record] for record in zip(*batch.columns)
            )
            results = [result for values in records for result in func(*values)]
            yield pa.RecordBatch.from_struct_array(pa.array(results, row))

    return df.mapInArrow(map_batches, from_arrow_schema(pa.schema(row)))


def _compute_signature(
    similarity: Similarity, doc_id: int | None, text: bytes | None
) -> Iterator[tuple]:
    shingles = similarity.shingles(text or b"")
    if not len(shingles):
        yield doc_id, 0, None, None, None
        return
    fingerprint = xxhash.xxh3_128_digest(shingles.tobytes())
    yield doc_id, len(shingles), fingerprint, similarity.halves(
        shingles
    ), parity_bitmap(shingles)


def _bucket_members(signatures: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `bucket` and `node` of each LSH table entry, dropping most singleton buckets.

    Entries are range-partitioned on both columns, which spreads a skewed bucket over many tasks.
    """
    n_keys = similarity.half_keys
    entries = (
        signatures.select(
            "node",
            "halves",
            posexplode(F.slice("halves", 1, n_keys)).alias("row", "left"),
        )
        .select(
            "*",
            posexplode(F.slice("halves", n_keys + 1, n_keys)).alias("column", "right"),
        )
        .select(xxhash64("row", "left", "column", "right").alias("bucket"), "node")
    )

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = batch["bucket"].to_numpy()
            # Always keep the first and last buckets, as they may continue in an adjacent batch.
            same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
            yield batch.filter(pa.array(same_bucket[1:] | same_bucket[:-1]))

    sorted_entries = entries.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket"
    )
    return sorted_entries.mapInArrow(drop_singletons, "bucket long, node long")


def _bucket_leaders(entries: DataFrame) -> DataFrame:
    """Map each `node` to the leaders (`first`) of its shared buckets, which may include itself."""
    leaders = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), count("*").alias("size"))
        .where("size > 1")
    )
    return (
        entries.join(settle_as_table(leaders), "bucket")
        .select("node", "first")
        .distinct()
    )


def _pair_with_leaders(
    members: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each node with its lowest-id and nearest leaders that pass the sketch filter."""
    pairs = members.where("node != first").withColumnsRenamed(
        {"node": "one", "first": "other"}
    )
    nearest = min_by("other", struct("differing", "other"))
    return (
        _filter_similar_pairs(pairs, sketches, least_difference, similarity)
        .groupBy("one")
        .agg(array_distinct(array(F.min("other"), nearest)).alias("others"))
        .select("one", explode("others").alias("other"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold.

    The sets are too large to store, so they are recomputed from the text.
    """

    def compute_shingles(node: int, text: bytes | None) -> Iterator[tuple]:
        if len(shingles := similarity.shingles(text or b"")):
            yield node, len(shingles), shingles.tobytes()

    candidate_ids = pairs.select(
        explode(array("one", "other")).alias("doc_id")
    ).distinct()
    candidate_texts = texts.join(
        materialize_lookup_table(candidate_ids), "doc_id", "left_semi"
    ).distinct()
    schema = pa.struct(
        {"node": pa.int64(), "n_shingles": pa.int64(), "shingles": pa.binary()}
    )
    shingle_sets = settle_as_table(
        _flat_map_rows(candidate_texts, compute_shingles, schema)
    )
    return _filter_similar_pairs(
        pairs.select("one", "other"), shingle_sets, difference, similarity
    ).drop("differing")


def _filter_similar_pairs(
    pairs: DataFrame,
    encoded_sets: DataFrame,
    distance_fn: Callable[[bytes, bytes], int],
    similarity: Similarity,
) -> DataFrame:
    """Keep the pairs whose `encoded_sets` (node, size, bytes) are similar under `distance_fn`."""

    @arrow_udf("long")
    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [distance_fn(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int64()
        )

    # Mark as nondeterministic so Spark doesn't evaluate it for both the filter and the projection.
    distance_udf = compute_distances.asNondeterministic()
    return (
        pairs.join(encoded_sets.toDF("other", "other_size", "other_bytes"), "other")
        .join(encoded_sets.toDF("one", "one_size", "one_bytes"), "one")
        .withColumn("differing", distance_udf("one_bytes", "other_bytes"))
        .where(similarity.allows(col("differing"), col("one_size") + col("other_size")))
        .select("one", "other", "differing")
    )


def _prospects(
    members: DataFrame, sketches: DataFrame, similarity: Similarity, quota: int
) -> DataFrame:
    """Find up to `quota` candidate pairs per component pair (`low`, `high`) across bucket groups.

    Candidates are salted into window partitions that each keep the `FIRST_QUOTA` nearest, so a
    larger quota is ranked by more tasks. If none of a component pair's partitions is full, none of
    its candidates were dropped.
    """
    candidates = _flat_map_rows(
        _build_tiles(members, sketches),
        partial(_search_tile, similarity, quota),
        _CANDIDATE_SCHEMA,
    )
    salt = pmod(xxhash64("one", "other"), lit(quota // FIRST_QUOTA))
    rank_window = Window.partitionBy("low", "high", salt).orderBy(
        "differing", "one", "other"
    )
    ranked = candidates.distinct().withColumn("rank", row_number().over(rank_window))
    return settle_as_table(ranked.where(col("rank") <= FIRST_QUOTA))


def _build_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Split multi-component bucket groups into blocks and build a tile for each pair of blocks.

    In an oversized group, the largest component gets the last blocks, which are not paired with
    each other.
    """

    def count_blocks(size: Column) -> Column:
        return ceil(size / BLOCK_BYTES)

    sizes = sketches.select("node", "component", (length("parity") + 64).alias("size"))
    isolated_size = when(F.sum("size") > BLOCK_BYTES, F.max("size")).otherwise(0)
    layouts = (
        members.join(sizes, "node")
        .groupBy("first", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("first")
        .agg(
            count("*").alias("components"),
            when(isolated_size > 0, max_by("component", "size")).alias("largest"),
            count_blocks(F.sum("size") - isolated_size).alias("mixed"),
            count_blocks(isolated_size).alias("uniform"),
        )
        .where("components > 1")
    )
    n_mixed = col("mixed")
    n_uniform = col("uniform")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    block = when(in_largest, n_mixed + pmod(node_hash, n_uniform)).otherwise(
        pmod(node_hash, n_mixed)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_mixed).otherwise(n_mixed + n_uniform) - 1
    )
    tile_members = (
        members.join(settle_as_table(layouts), "first")
        .join(sketches, "node")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .withColumn("tile", sort_array(array("block", "partner")))
    )
    member = struct("n_shingles", "node", "component", "block", "parity")
    return (
        repartition_by_keys(tile_members, "first", "tile")
        .groupBy("first", "tile")
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("tile", "members")
    )


def _search_tile(
    similarity: Similarity, quota: int, tile: list[int], members: list[dict]
) -> Iterator[tuple]:
    """Compare each member, smallest first, with the larger ones that pass the size filter."""
    *numeric_fields, parities = zip(*(member.values() for member in members))
    sizes, nodes, components, blocks = np.array(numeric_fields)
    ends = np.searchsorted(sizes * similarity.min_percent, sizes * 100, side="right")
    candidates, bitmap_length = defaultdict(list), 0
    for i, end in enumerate(ends):
        if end == i + 1:
            continue
        if len(parities[i]) != bitmap_length:
            bitmap_length, offset = len(parities[i]), i
            bitmaps = np.array(
                [folded(parity, bitmap_length) for parity in parities[offset:]]
            )
        eligible = components[i + 1 : end] != components[i]
        if tile[0] != tile[1]:
            eligible &= blocks[i + 1 : end] != blocks[i]
        indices = i + 1 + np.flatnonzero(eligible)
        bit_counts = np.bitwise_count(bitmaps[indices - offset] ^ bitmaps[i - offset])
        distances = bit_counts.sum(axis=1, dtype=np.int64)
        is_similar = similarity.allows(distances, sizes[i] + sizes[indices])
        for j, distance in zip(indices[is_similar], distances[is_similar]):
            pairs = candidates[tuple(sorted((components[i], components[j])))]
            pairs.append((distance, nodes[i], nodes[j]))
            if len(pairs) > 2 * quota:
                pairs[:] = nsmallest(quota, set(pairs))
    for component_pair, pairs in candidates.items():
        yield from (component_pair + pair for pair in nsmallest(quota, set(pairs)))
