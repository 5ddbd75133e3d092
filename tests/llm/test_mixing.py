from collections import Counter, defaultdict

import pytest

from horma.llm.mixing import MixConfig, mix_sources, plan_mix
from horma.llm.queries import source_mix
from tests.llm.corpus import stored, with_extra_columns
from tests.support import make_df, sorted_values, values

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_allocation(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = remaining / sum(weights[name] for name in sizes.keys() - capped)
        over_cap = {
            name for name in sizes if scale * weights[name] > 3 * sizes[name]
        } - capped
        if not over_cap:
            return {name: min(3 * sizes[name], scale * weights[name]) for name in sizes}
        capped |= over_cap


def test_source_mix_is_within_tolerance_of_targets(spark, medium_chain):
    sizes = Counter()
    for doc in stored(medium_chain, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = reference_allocation(
        sizes, {name: index % 3 + 1 for index, name in enumerate(sorted(sizes))}
    )
    sampled, variance = Counter(), Counter()
    for row in source_mix(spark, medium_chain).collect():
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled[row.source] += row.taken
        fraction = row.target / row.source_size % 1
        variance[row.source] += row.size**2 * fraction * (1 - fraction)
    assert all(
        abs(sampled[name] - targets[name]) <= 3 * variance[name] ** 0.5
        for name in targets
    )
    assert sampled.total() == pytest.approx(sizes.total(), rel=0.05)


def test_stochastic_rounding_is_unbiased_for_small_sources(spark, tmp_path):
    rows = [(n, "w " * 100, f"{n:04}") for n in range(3000)]
    make_df(spark, DOCUMENT_SCHEMA, *rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    means = source_mix(spark, str(tmp_path)).groupBy("target").mean("taken")
    assert dict(values(means)) == pytest.approx({50: 50, 100: 100, 150: 150}, abs=5)


def test_redistributes_excess_until_no_source_exceeds_cap(at_scale):
    sizes = {"B": 100_000, "a": 10, "b": 12_000, "z": 0, "é": 30_000, None: 3}
    docs = make_df(
        at_scale,
        DOCUMENT_SCHEMA,
        *((1, "w\v" * size, name) for name, size in sizes.items()),
    )
    plan = plan_mix(docs, MixConfig((1, 2, 3))).collect()
    expected = reference_allocation(sizes, dict(zip(sizes, (1, 2, 3, 1, 2, 3))))
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {row.source for row in plan if row.copies == 3} == {"a", "b", None}


def test_output_matches_plan_regardless_of_partitioning(spark):
    rows = [(n, "one two", "hot" if n % 4 else "rare") for n in range(2000)]
    rows += [
        (None, "one", None),
        (7, "one two", "hot"),
        (-1, None, "rare"),
        (-2, "", "unlisted"),
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENT_SCHEMA, *rows), "rate seed size col target"
    )
    config = MixConfig({"hot": 1, "rare": 1.5, None: 1})
    planned = Counter()
    copies_by_source = defaultdict(set)
    for doc_id, source, copies in values(
        plan_mix(docs, config), "doc_id source copies"
    ):
        planned[doc_id] += copies
        copies_by_source[source].add(copies)
    mixed = mix_sources(docs.repartition(3), config)
    assert mixed.columns == docs.columns
    assert Counter(values(mixed, "doc_id")) == +planned
    assert copies_by_source == {
        "hot": {0, 1},
        "rare": {2, 3},
        None: {3},
        "unlisted": {0},
    }
    assert planned.total() == pytest.approx(2000, rel=0.05)


def test_handles_empty_input_and_blank_documents(spark):
    assert mix_sources(make_df(spark, DOCUMENT_SCHEMA), MixConfig((1,))).isEmpty()
    blank_docs = make_df(spark, DOCUMENT_SCHEMA, (1, None, "a"), (2, " \n", None))
    assert (
        sorted_values(plan_mix(blank_docs, MixConfig((1,))), "size copies target")
        == [(0, 0, 0)] * 2
    )
