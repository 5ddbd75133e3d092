import random
from itertools import combinations, count, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from horma.llm import minhash
from horma.llm.queries import near_duplicate_groups
from horma.llm.shingles import Similarity, difference, least_difference, parity_bitmap
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    reference_connected_components,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_results_equal, sorted_values, values


def numbered(*stretches: range) -> str:
    return " ".join(f"w{word_id}" for word_ids in stretches for word_id in word_ids)


def test_near_duplicate_groups_match_reference_sql(spark, medium_chain):
    expected = run_reference_sql("near_duplicate_groups", medium_chain)
    assert_results_equal(near_duplicate_groups(spark, medium_chain), expected)


def test_threshold_boundaries_and_edge_cases(spark):
    long_text = generate_text(0, 200_000)
    docs = documents(
        spark,
        *[
            (1, numbered(range(104))),
            (2, numbered(range(84))),
            (3, numbered(range(21, 104))),
        ],
        *[
            (4, "Two\v words"),
            (4, "Two\v words"),
            (5, " two WORDS\n"),
            (6, "words two"),
        ],
        *[(7, "É"), (8, "é"), (9, None), (10, ""), (11, " "), (None, "two words")],
        *[(12, long_text), (13, long_text[:-50_000])],
    )
    result = minhash.near_duplicates(
        with_extra_columns(docs, "node component kept halves")
    )
    *rows, long_row, truncated_row = sorted_values(result)
    assert rows == [
        (None, 1, None, True),
        *[(1, 100, 1, True), (2, 80, 1, False), (3, 79, 3, True)],
        *[(4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True)],
        *[
            (7, 1, 7, True),
            (8, 1, 8, True),
            (9, 0, 9, True),
            (10, 0, 10, True),
            (11, 0, 11, True),
        ],
    ]
    assert (long_row[2], truncated_row[2]) == (12, 12)


def test_oversized_buckets_preserve_connected_components(at_scale, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(minhash, "FIRST_QUOTA", 2)
    monkeypatch.setattr("horma.llm.frames.BROADCAST_BYTES", -1)
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(60), rng.randint(46, 56))) | {100 + n, 200 + n % 9}
        for n in range(100)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    docs = documents(at_scale, *enumerate(map(numbered, sets)))
    result = minhash.near_duplicates(docs, Similarity(shingle_words=1))
    expected = reference_connected_components(range(len(sets)), edges)
    assert 10 < len(set(expected.values())) < 90
    assert dict(values(result, "doc_id component_id")) == expected


def test_small_candidate_windows_find_match_after_many_false_positives(
    spark, monkeypatch
):
    similarity = Similarity(shingle_words=1)
    find_candidates = minhash._prospects
    ranks = []
    colliding_ids = (
        n for n in count(1000) if similarity.shingles(b"w%d" % n)[0] % 256 == 0
    )

    def take_colliding(n_words: int) -> list[int]:
        """Return unused word IDs that map to the same parity bit and cancel out in pairs."""
        return list(islice(colliding_ids, n_words))

    def record_max_rank(*args):
        candidates = find_candidates(*args)
        ranks.append(candidates.groupBy().max("rank").first()[0])
        return candidates

    monkeypatch.setattr(minhash, "FIRST_QUOTA", 4)
    monkeypatch.setattr(minhash, "_prospects", record_max_rank)
    shared = range(40)
    bridge = take_colliding(4)
    group_words = [take_colliding(6), take_colliding(6)]
    # These match no other document, but sort first in the buckets shared by the bridge endpoints.
    singletons = [
        numbered(shared, bridge, range(n, n + 14)) for n in range(100, 940, 14)
    ]
    groups = [
        numbered(shared, words, take_colliding(2))
        for words in group_words
        for _ in range(3)
    ]
    endpoints = [numbered(shared, words[:4], bridge) for words in group_words]

    docs = documents(spark, *enumerate(singletons + groups + endpoints))
    components = dict(
        values(minhash.near_duplicates(docs, similarity), "doc_id component_id")
    )
    assert components == {doc_id: min(doc_id, 60) for doc_id in range(68)}
    assert len(ranks) > 1 and max(ranks) == 4


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1) + " end"),
        (2, generate_text(1) + " end"),
        (4, generate_text(2)),
    ]
    docs = with_extra_columns(
        documents(spark, *rows, (5, None), (None, "a")), "kept count row"
    )
    deduped = minhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted_values(deduped, "doc_id") == [None, 2, 4, 5]


def test_handles_empty_input(spark):
    assert minhash.drop_near_duplicates(documents(spark)).isEmpty()


def test_half_key_collision_rate_matches_recall_model():
    similarity = Similarity(shingle_words=1)

    def compute_half_keys(word_ids: range) -> np.ndarray:
        return similarity.halves(similarity.shingles(numbered(word_ids).encode()))

    starts = range(0, 100_000, 100)
    collisions = np.array(
        [
            compute_half_keys(range(n, n + 90))
            == compute_half_keys(range(n + 10, n + 100))
            for n in starts
        ]
    )
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.01)
    assert collisions.reshape(len(starts), 2, -1).any(axis=2).all()
    assert similarity.recall(0.8) > 0.9999


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 5000), min_size=1, max_size=300)] * 2)
def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(left, right):
    arrays = [np.array(sorted(hashes), np.uint64) for hashes in (left, right)]
    assert difference(*(hashes.tobytes() for hashes in arrays)) == len(left ^ right)
    assert least_difference(*map(parity_bitmap, arrays)) <= len(left ^ right)
