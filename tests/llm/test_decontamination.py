"""Test benchmark overlap against a brute-force search. All test data is synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from horma.llm.decontamination import (
    build_benchmark_ngrams,
    find_contamination,
    remove_passages,
)
from horma.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import (
    assert_results_equal,
    executed_plan,
    make_df,
    sorted_values,
    values,
)

ITEM_SCHEMA = "item_id long, text string"
FINDING_COLUMNS = "doc_id n_words passages item_ids"


def find_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer("[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def reference_findings(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    matches = find_words(text)
    hits = set()
    item_ids = set()
    words = [word[0] for word in matches]
    for item_id, item_text in items:
        item_words = [word[0] for word in find_words(item_text)]
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[n : n + length]
            for n in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hits.update(range(start, start + length))
                item_ids.update([] if item_id is None else [str(item_id)])
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hits.__contains__)
        if is_hit
    ]
    passages = [
        (run[0], len(run), matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return len(words), passages, sorted(item_ids)


def test_benchmark_overlap_matches_reference_sql_without_shuffle(spark, medium_chain):
    result = benchmark_overlap(spark, medium_chain)
    assert_results_equal(result, run_reference_sql("benchmark_overlap", medium_chain))
    assert 0 < result.where("contaminated").count() < result.count() / 10
    assert "Exchange" not in executed_plan(result)


@pytest.mark.parametrize("max_pattern_chars", [10**6, 150])
def test_edge_cases_with_single_or_multiple_automata(spark, max_pattern_chars):
    rng = random.Random(5)

    def random_text(n_words: int) -> str:
        vocabulary = ["a", "A", "ab", "b", "É", "é", "😀", "7", "x y"]
        separators = [" ", " ", "_", ", ", "\n\n", "\x00", "--"]
        return "".join(
            rng.choice(separators) + rng.choice(vocabulary) for _ in range(n_words)
        )

    items = [(n, random_text(rng.randint(3, 9))) for n in range(2, 14)]
    items += [(None, "7 7"), (20, None), (21, " ?! "), (22, "lone")]
    items += [(2, "ab ab"), (30, items[0][1])]
    rows = [(n, random_text(n)) for n in range(80)]
    rows += [(None, None), (90, "alone, LONE lonely"), (91, items[1][1]), *rows[-2:]]
    docs = with_extra_columns(
        documents(spark, *rows), "doc earlier found digest passages"
    )
    ngrams = build_benchmark_ngrams(
        with_extra_columns(make_df(spark, ITEM_SCHEMA, *items, *items), "words window"),
        4,
    )
    result = find_contamination(docs, ngrams, max_pattern_chars)

    expected = [(doc_id, *reference_findings(text, items, 4)) for doc_id, text in rows]
    assert sorted_values(result, FINDING_COLUMNS) == sorted(
        expected, key=lambda r: (r[0] is not None, r[0])
    )
    assert result.columns == [*docs.columns, "n_words", "item_ids"]


def test_removes_questions_and_answers_from_long_text(spark):
    items = make_df(
        spark,
        "item_id string, question string, answer string",
        ("q", "Who won?", "Ana"),
    )
    ngrams = build_benchmark_ngrams(items, parts=["question", "answer"])
    filler = generate_text(1, 200_000, "xb")
    rows = [(1, f"😀 {filler} WHO... won {filler} (ana)"), (2, None), (3, "won Anabel")]
    result = find_contamination(documents(spark, *rows), ngrams).orderBy("doc_id")
    cleaned = result.select(remove_passages(col("text"), col("passages")))
    assert values(cleaned) == [f"😀 {filler}  {filler} ()", None, "won Anabel"]
    assert values(result, "item_ids") == [["q"], [], []]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    no_ngrams, one_ngram = (
        build_benchmark_ngrams(make_df(spark, ITEM_SCHEMA, *rows))
        for rows in ([], [(1, "a")])
    )
    assert values(
        find_contamination(documents(spark, (1, "a b")), no_ngrams), FINDING_COLUMNS
    ) == [(1, 2, [], [])]
    assert find_contamination(documents(spark), one_ngram).count() == 0
