"""Tests comparing the distributed operators with brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id

from horma.operators.asof import asof_join
from horma.operators.balances import chain_balances
from horma.operators.components import connected_components
from horma.operators.itemsets import frequent_itemsets, extend_itemsets
from horma.operators.ordered import (
    highest,
    group_ordered,
    last_non_null,
    number_rows,
    total,
)
from horma.operators.similarity import find_similar_pairs
from horma.operators.updates import remap, update_where
from tests.support import (
    before_storing,
    executed_plan,
    make_df,
    settings,
    sorted_values,
    values,
)


def generate_events(count: int) -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (rng.choice([5, 5, rng.randrange(9)]), step, rng.choice([None, None, -3, 1, 8]))
        for step in range(count)
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_running_aggregates_carry_across_slices(request, session):
    rows = generate_events(200)
    value_col = col("value")
    df = make_df(
        request.getfixturevalue(session), "key int, step int, value int", *rows
    )
    aggregated = group_ordered(df, ["key"], [desc("step")]).with_preceding(
        summed=total(value_col), most=highest(value_col), last=last_non_null(value_col)
    )
    expected = []
    for key, step, _ in rows:
        preceding = [
            v
            for k, s, v in sorted(rows, key=lambda r: -r[1])
            if k == key and s > step and v
        ]
        expected.append(
            (
                step,
                sum(preceding),
                max(preceding, default=None),
                (preceding or [None])[-1],
            )
        )
    assert sorted_values(aggregated.rows, "step summed most last") == sorted(expected)


def test_skewed_group_is_split_across_tasks(at_scale):
    df = at_scale.range(3000).withColumn("key", greatest("id", lit(1000)))
    slice_sizes_df = (
        group_ordered(df, ["key"], ["id"]).table.groupBy("key", "_slice").count()
    )
    assert max(values(slice_sizes_df, "count")) < 850
    assert not group_ordered(df, ["id"], ["key"]).is_sliced


def test_ties_share_a_rank_across_slices(at_scale):
    rows = [(key, step % 3, step % 17, step) for key, step, _ in generate_events(150)]
    df = make_df(at_scale, "key int, team int, score int, id int", *rows)
    ranked = (
        group_ordered(df, ["key"], [desc("score")])
        .with_rank("overall")
        .with_rank("own", ["team"])
    )
    expected = [
        (
            row_id,
            1 + sum(k == key and s > score for k, _, s, _ in rows),
            1 + sum((k, t) == (key, team) and s > score for k, t, s, _ in rows),
        )
        for key, team, score, row_id in rows
    ]
    assert sorted_values(ranked.rows, "id overall own") == sorted(expected)


def test_row_numbers_have_no_gaps(at_scale):
    words = [f"w{n * 37 % 101}" for n in range(101)]
    numbered_df = number_rows(
        make_df(at_scale, "word string", *words), "id", ["word"], after=2**40
    )
    assert sorted_values(numbered_df, "id word") == list(
        enumerate(sorted(words), start=2**40 + 1)
    )


def test_running_balances_handle_resets(at_scale):
    rows = [
        (key, step, 10, delta, None if delta else step % 4)
        for key, step, delta in generate_events(120)
    ]
    df = make_df(
        at_scale, "key int, step int, opening int, delta int, set_to int", *rows
    )
    balances, expected = {}, []
    for key, step, opening, delta, set_to in sorted(rows, key=lambda row: row[1]):
        previous_balance = balances.get(key, opening)
        balances[key] = previous_balance + delta if delta else set_to
        expected.append((step, previous_balance, balances[key]))
    assert (
        sorted_values(chain_balances(df, "key", ["step"]), "step before after")
        == expected
    )


def test_asof_join_includes_effective_date(spark):
    facts_df = make_df(
        spark, "key int, day int", (1, 1), (1, 2), (1, 4), (1, 9), (2, 9)
    )
    changes_df = make_df(
        spark, "key int, day int, price int", (1, 2, 20), (1, 5, 50), (3, 1, 1)
    )
    joined_df = asof_join(facts_df, changes_df, "key", "day", "price").orderBy(
        "key", "day"
    )
    assert values(joined_df, "price") == [None, 20, 20, 50, None]


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = make_df(spark, "a int, b int", (1, 2), (None, 3), (5, 4))
    swapped_df = update_where(df, col("a") < col("b"), a=col("b"), b=col("a"))
    assert values(swapped_df) == [(2, 1), (None, 3), (5, 4)]


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path_nodes = list(range(300))
    random.Random(5).shuffle(path_nodes)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, n) for n in range(500, 600)],
        (700, 700),
        (999, 500),
    ]
    actual = dict(
        values(connected_components(make_df(spark, "a bigint, b bigint", *edges)))
    )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_connected_components_planning_scales_to_many_iterations(spark):
    edges_df = spark.range(10_000).selectExpr("id", "id + 1 AS next")
    assert values(connected_components(edges_df).groupBy("component").count()) == [
        (0, 10_000)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 1000), (2, 3), (1, 1)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, max_edits, crowd):
    rng = random.Random(7)
    texts = {"".join(rng.choices("ab👞", k=rng.randint(1, 6))) for _ in range(120)}
    texts |= {f"maria {text} luz" for text in sorted(texts)[::2]}
    df = make_df(
        spark, "block int, text string", *[(1, text) for text in texts], (2, "ab")
    )
    expected = [
        (1, left, right, distance)
        for left, right in combinations(
            sorted(texts, key=lambda text: (len(text), text)), 2
        )
        if (distance := edit_distance(left, right)) <= max_edits
    ]
    assert sorted_values(find_similar_pairs(df, max_edits, crowd)) == sorted(expected)


def test_medium_sized_block_is_matched_without_row_explosion(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choices("abcdeñ👞", k=rng.randint(0, 8))) for _ in range(450)}
    df = make_df(spark, "block int, text string", *[(1, text) for text in texts])
    stored_row_counts = []
    with before_storing(lambda stored_df: stored_row_counts.append(stored_df.count())):
        actual = sorted_values(find_similar_pairs(df, 2))
    assert max(stored_row_counts) <= 2 * len(texts)
    assert actual == sorted(
        (1, left, right, distance)
        for left, right in combinations(
            sorted(texts, key=lambda text: (len(text), text)), 2
        )
        if (distance := edit_distance(left, right)) <= 2
    )


@pytest.mark.parametrize(("min_baskets", "max_size"), [(12, None), (1, 2), (70, None)])
def test_itemsets_are_counted_exactly(spark, monkeypatch, min_baskets, max_size):
    monkeypatch.setattr("horma.operators.itemsets.BLOCK_ITEMS", 4)
    rng = random.Random(9)
    baskets = [{0, *rng.sample(range(9), rng.randrange(6))} for _ in range(200)]
    baskets += [set(range(12))] * 2
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in [0, *items]
    ]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(1, (max_size or len(items)) + 1)
        for subset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(
        make_df(spark, "basket int, item int", *basket_items), min_baskets, max_size
    )
    expected = [
        (list(s), n, len(baskets))
        for s, n in support_counts.items()
        if n >= min_baskets
    ]
    assert sorted_values(itemsets_df) == sorted(expected)


def test_oversized_baskets_are_not_expanded(spark):
    # Expanding either oversized basket would produce five billion pairs.
    oversized_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_df = spark.range(100_000).selectExpr(
        "greatest(id, 1) + 10 AS basket", "id AS item"
    )
    pairs_df = frequent_itemsets(oversized_df.union(small_df), min_baskets=3).where(
        "size(items) > 1"
    )
    assert values(pairs_df, "items baskets") == [([0, 1], 3)]


def test_large_basket_expansion_is_balanced_across_partitions(spark):
    occurrences_df = spark.range(40_000).selectExpr(
        "id % 10 AS basket",
        "16 AS blocks",
        "array(0L) AS prefix",
        "id AS item",
        "0L AS mask",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        partition_sizes = values(
            extend_itemsets(occurrences_df).groupBy(spark_partition_id()).count(),
            "count",
        )
    assert sum(partition_sizes) == 10 * 4000 * 3999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 30


def test_remap_uses_adaptive_skew_join_for_hot_key(at_scale):
    df = at_scale.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    mapping_df = at_scale.range(90_000).selectExpr(
        "id + 0 AS old_key", "-id AS new_key"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(at_scale, skew_conf):
        remapped_df = remap(df, "key", mapping_df)
        assert len(remapped_df.collect()) == 90_000
    assert "skew=true" in executed_plan(remapped_df)
