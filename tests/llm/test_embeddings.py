from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from horma.llm import collisions, neighbors
from horma.llm.collisions import SimilarityConfig, embedding_duplicates
from horma.llm.neighbors import Forest, Query, SearchConfig, nearest_neighbors
from horma.llm.queries import embedding_duplicate_groups, embedding_neighbors
from tests.llm.corpus import reference_connected_components, stored, with_extra_columns
from tests.support import before_storing, make_df, sorted_values, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 0.0],
]


def generate_clustered_vectors(count: int, n_clusters: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((n_clusters, 32))
    return centers[np.arange(count) % n_clusters] + noise * rng.standard_normal(
        (count, 32)
    )


def duplicates_by_brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, degree - 1, components[n], n == components[n])
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


def recall(result: DataFrame, vectors: np.ndarray, queries: range, k: int) -> float:
    neighbors_by_query = defaultdict(list)
    for query, rank, neighbor, score in sorted_values(result):
        assert score == pytest.approx(vectors[query] @ vectors[neighbor], abs=1e-12)
        neighbors_by_query[query].append((-score, neighbor))
        assert rank == len(neighbors_by_query[query])
    assert list(neighbors_by_query) == list(queries)
    hits = 0
    for query, retrieved in neighbors_by_query.items():
        assert retrieved == sorted(retrieved) and len(retrieved) == k
        exact_top_k = [n for n in np.argsort(-vectors @ vectors[query]) if n != query][
            :k
        ]
        hits += len({neighbor for _, neighbor in retrieved} & set(exact_top_k))
    return hits / k / len(queries)


def test_duplicate_groups_match_brute_force(spark, small_chain):
    rows = stored(small_chain, "embeddings")
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    result = embedding_duplicate_groups(spark, small_chain)
    assert sorted_values(result) == duplicates_by_brute_force(vectors, labels)


@pytest.mark.parametrize("cost_of_dealing", [256, 1], ids=["one cell", "many deals"])
def test_pairs_near_threshold_are_counted_once(at_scale, monkeypatch, cost_of_dealing):
    monkeypatch.setattr(collisions, "PAIRS_PER_TRIP", cost_of_dealing)
    vectors = generate_clustered_vectors(400, 5, 0.3)
    vectors[300:] = vectors[0]
    labels = np.arange(400) % 2
    df = make_df(
        at_scale, EMBEDDING_SCHEMA, *zip(range(400), vectors.tolist(), labels.tolist())
    )
    result = embedding_duplicates(df, SimilarityConfig(0.93, block_rows=20))
    assert sorted_values(result) == duplicates_by_brute_force(vectors, labels)


def test_vectors_are_fetched_only_for_tiles_with_candidates(spark):
    vectors = generate_clustered_vectors(1000, 990, 0.01)
    fetch_counts = []
    df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        *((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )

    def record_fetches(stored_df: DataFrame) -> None:
        if "low" in stored_df.columns and "block" in stored_df.columns:
            fetch_counts.append(stored_df.count())
            assert "embedding" not in stored_df.columns

    with before_storing(record_fetches):
        result = embedding_duplicates(df, SimilarityConfig(0.93, block_rows=100))
    assert sorted_values(result) == duplicates_by_brute_force(vectors, np.zeros(1000))
    assert 20 <= sum(fetch_counts) < 1000


def test_embedding_duplicates_handles_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e200, 1e199], 1),
        (3, [1.0, 0.0], 2),
    ]
    rows += [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (6, [1.0, 0.0, 0.0], 1)]
    rows += [
        (None, [1.0, 0.0], 1),
        *((n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, 7)),
    ]
    df = with_extra_columns(
        make_df(spark, EMBEDDING_SCHEMA, *rows), "node links copies kept"
    )
    assert sorted_values(embedding_duplicates(df, SimilarityConfig(0.93))) == [
        *[(None, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)],
        *[(n, 0, n, True) for n in range(3, 19)],
    ]


def test_neighbor_recall_on_stored_embeddings(spark, medium_chain):
    vectors = np.array([row["embedding"] for row in stored(medium_chain, "embeddings")])
    queries = range(0, len(vectors), 20)
    assert (
        recall(embedding_neighbors(spark, medium_chain), vectors, queries, 20) >= 0.95
    )


def test_neighbor_recall_with_varying_norms_across_shards(at_scale):
    vectors = generate_clustered_vectors(2000, 40, 0.5) * np.random.default_rng(
        1
    ).lognormal(0, 0.5, (2000, 1))
    df = make_df(
        at_scale,
        EMBEDDING_SCHEMA,
        *((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )
    config = SearchConfig(k=10, shard_rows=700)
    result = nearest_neighbors(df, df.where("vec_id < 80"), config)
    assert recall(result, vectors, range(80), 10) >= 0.95


def test_queries_prune_shards_with_distant_hashes(spark, monkeypatch):
    vectors, visits, original_visit = (
        generate_clustered_vectors(4000, 200, 0.05),
        [],
        neighbors._visit,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def count_visits(forests, queries, config):
        visits.append((forests.count(), queries.count()))
        return original_visit(forests, queries, config)

    monkeypatch.setattr(neighbors, "_visit", count_visits)
    df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        *((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )
    result = nearest_neighbors(
        df, df.where("vec_id < 100"), SearchConfig(k=5, shard_rows=100)
    )
    assert recall(result, vectors, range(100), 5) >= 0.95
    assert visits[0] == (40, 100) and visits[1][1] < 100 * 40 / 2


def test_search_stops_early_when_neighbors_are_close():
    vectors = generate_clustered_vectors(5000, 100, 0.2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(np.arange(5000), vectors, SearchConfig(k=10))
    candidates, _ = forest.candidates(
        Query(0, vectors[0], forest.strings_of(vectors[:1])[0])
    )
    assert 10 <= len(candidates) < 100


def test_search_stops_at_score_floor_when_shard_has_no_close_neighbors():
    vectors = generate_clustered_vectors(5001, 5001, 0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(np.arange(5000), vectors[1:], SearchConfig(k=10))
    query = Query(-1, vectors[0], forest.strings_of(vectors[:1])[0], floor=0.9)
    assert len(forest.candidates(query)[0]) < 250
    assert not len(forest.nearest(query)[0])


def test_nearest_neighbors_handles_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (4, [2.0, 1.0], 0),
        (3, [2.0, -1.0], 0),
        (3, [2.0, -1.0], 0),
    ]
    rows += [(2, [-1.0, 0.0], None), (None, [9.0, 0.0], 0), (5, [1.0, 0.0, 0.0], 0)]
    rows += [(n, vector, 0) for n, vector in enumerate(INVALID_VECTORS, 6)]
    df = with_extra_columns(
        make_df(spark, EMBEDDING_SCHEMA, *rows), "score rank shard dimensions"
    )
    result = nearest_neighbors(
        df, df.where("vec_id NOT BETWEEN 2 AND 4"), SearchConfig(k=20)
    )
    assert values(result.orderBy("rank")) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_handles_empty_input(spark):
    empty_df = make_df(spark, EMBEDDING_SCHEMA)
    assert embedding_duplicates(empty_df, SimilarityConfig(0.93)).isEmpty()
    for queries in (empty_df, make_df(spark, EMBEDDING_SCHEMA, (1, [1.0], 0))):
        assert nearest_neighbors(empty_df, queries, SearchConfig(k=1)).isEmpty()
