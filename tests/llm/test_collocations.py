"""Test phrase counts and collocations against a brute-force reference. All text is synthetic."""

import random
import re
from collections import Counter

import pytest

from horma.llm import phrases
from horma.llm.collocations import get_top_collocations, score_collocations
from horma.llm.phrases import MiningConfig, frequent_phrases
from horma.llm.queries import top_collocations
from tests.llm.corpus import run_reference_sql, with_extra_columns
from tests.support import assert_results_equal, make_df, sorted_values

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"
PHRASE_SCHEMA = "lang string, phrase string, words int, count long"


def generate_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["a", "B", "b", "É", "é", "x-y", " ", "\x00", "😀", "￮", "new York City"]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\v", "\r\n", "?!"]
    rows = [
        (
            doc_id,
            rng.choice(["en", "en", "fr", "", "und", None]),
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(doc_id)),
        )
        for doc_id in range(70)
    ]
    return [
        *rows,
        *rows[-3:],
        (None, None, None),
        (None, "de", "la " * 9),
        (1, "it", "..."),
    ]


def reference_counts(rows: list[tuple], mining: MiningConfig) -> dict[tuple, int]:
    counts = Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for length in range(1, mining.max_words + 1):
                counts.update(
                    (lang, words[n : n + length])
                    for n in range(len(words) - length + 1)
                )
    return {key: count for key, count in counts.items() if count >= mining.min_count}


def reference_ranking(counts: dict[tuple, int], top: int) -> list[tuple]:
    scored = []
    for (lang, words), count in counts.items():
        padded = f" {' '.join(words)} "
        if len(words) > 1 and not any(
            other_lang == lang
            and longer != words
            and padded in f" {' '.join(longer)} "
            and 2 * longer_count >= count
            for (other_lang, longer), longer_count in counts.items()
        ):
            splits = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in splits
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
            )
            score = 10**6 * count * count // (left * right)
            scored.append(
                (lang, " ".join(words), count, left, right, counts[lang, ()], score)
            )
    ranks, ranking = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranking += [(lang, ranks[lang], *rest)] if ranks[lang] <= top else []
    return ranking


def test_top_collocations_match_reference_sql(spark, small_chain):
    assert_results_equal(
        top_collocations(spark, small_chain),
        run_reference_sql("top_collocations", small_chain),
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(4, 3, shards=3),
        MiningConfig(3, 2, shards=1),
        MiningConfig(3, 4, 2, max_slots=1),
    ],
)
def test_edge_cases_match_reference_across_shard_and_slot_counts(
    at_scale, monkeypatch, mining
):
    monkeypatch.setattr(phrases, "_LOT_BYTES", 100)
    monkeypatch.setattr(phrases, "_BYTES_PER_SLOT", 1)
    rows = generate_edge_case_rows()
    docs = with_extra_columns(
        make_df(at_scale, DOCUMENT_SCHEMA, *rows), "shard bytes phrase count"
    )
    phrase_counts = frequent_phrases(docs, mining)
    expected = reference_counts(rows, mining)
    assert sorted_values(phrase_counts) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in expected.items()
    )
    ranking = get_top_collocations(score_collocations(phrase_counts), top=25)
    assert sorted_values(ranking) == reference_ranking(expected, top=25)


def test_longer_phrases_become_candidates_mid_pass_only_if_subphrases_are_frequent(
    spark, monkeypatch
):
    monkeypatch.setattr(phrases, "_BYTES_PER_SLOT", 1)
    phrases_per_step = []
    original_advanced = phrases._advanced

    def spy_advanced(counters, observed_counts, *args):
        phrases_per_step.append(
            {*sorted_values(phrases._counters_to_phrases(observed_counts), "phrase")}
            - {"", "rare"}
        )
        return original_advanced(counters, observed_counts, *args)

    monkeypatch.setattr(phrases, "_advanced", spy_advanced)
    rows = [(doc_id, "en", "a b c") for doc_id in range(200)] + [(200, "en", "rare a")]
    phrase_counts = frequent_phrases(
        make_df(spark, DOCUMENT_SCHEMA, *rows), MiningConfig(3, 5, shards=4)
    )
    unigrams = {"a", "b", "c"}
    bigrams = {"a b", "b c"}
    trigrams = {"a b c"}
    all_ngrams = unigrams | bigrams | trigrams
    assert phrases_per_step == [
        unigrams,
        unigrams | bigrams,
        all_ngrams,
        all_ngrams,
        bigrams | trigrams,
        trigrams,
    ]
    assert sorted_values(phrase_counts.where("words = 3"), "count") == [200]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 10**13 + 1
    counts = {
        "": 9 * n,
        "x": 3 * n,
        "y": 4 * n,
        "z": n + 3,
        "x y": 3 * n,
        "y z": n + 1,
        "x y z": n,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    assert sorted_values(score_collocations(make_df(spark, PHRASE_SCHEMA, *rows))) == [
        ("en", "x y", 3 * n, 3 * n, 4 * n, 9 * n, 750_000),
        ("en", "x y z", n, 3 * n, n + 1, 9 * n, 333_333),
    ]
    scored = score_collocations(
        make_df(spark, PHRASE_SCHEMA, *rows), subsumed_percent=100
    )
    assert sorted_values(scored.where("phrase = 'y z'"), "score") == [249_999]


def test_empty_input_returns_no_rows(spark):
    phrase_counts = frequent_phrases(make_df(spark, DOCUMENT_SCHEMA), MiningConfig())
    assert get_top_collocations(score_collocations(phrase_counts), top=5).count() == 0
