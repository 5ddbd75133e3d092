"""Test bulk search against a brute-force reference that checks every request on every row."""

import random
import re
from functools import cache

from pyspark.sql.functions import col, lit

from horma.functions.text import fold_letters_constant
from horma.operators.patterns import candidates, contains_pattern
from horma.plans.bulk_search import run_bulk_search
from tests.support import assert_scalable, before_storing, make_df, sorted_values

REQUEST_SCHEMA = "request long, model string, color string, size string"


@cache
def holds(text: str, wanted: str | None) -> bool:
    if wanted is None:
        return False
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"(?s)\\?.", f"%{fold_letters_constant(wanted)}%")
    regex = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return bool(re.fullmatch(regex, fold_letters_constant(text), re.DOTALL))


def answer(rows: list[tuple]) -> tuple:
    in_stock = [(branch, quantity) for *_, branch, quantity in rows if quantity > 0]
    return (
        len(rows),
        sum(quantity for _, quantity in in_stock),
        sorted({branch for branch, _ in in_stock}),
    )


def shop(spark, stock: list[tuple]) -> dict:
    """Build a model, SKU and stock row for each (name, color, size, branch, quantity) tuple."""
    df = make_df(
        spark,
        "sku_id long, name string, color string, size string, branch_id long, quantity int",
        *[(sku_id, *row) for sku_id, row in enumerate(stock)],
    )
    return {
        "shoe_models": df.selectExpr("sku_id AS model_id", "name", "1 AS list_price"),
        "skus": df.selectExpr(
            "sku_id", "sku_id model_id", "color", "size::DECIMAL(3, 1) size"
        ),
        "branch_stock": df.select("sku_id", "branch_id", "quantity"),
    }


def test_fuzzed_searches_match_brute_force(at_scale):
    rng = random.Random(6)

    def generate_text(max_length: int, extra_chars: str = "") -> str:
        alphabet = [
            "a",
            "Á",
            "é",
            "b",
            "ø",
            "O",
            "ß",
            " ",
            "\n",
            "😀",
            "%",
            "_",
            "\\",
            ".",
            *extra_chars,
        ]
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    sizes = ["2.0", "2.5", "12.5"]
    stock = [
        (
            generate_text(9),
            generate_text(4),
            rng.choice(sizes),
            rng.randrange(4),
            rng.randint(-1, 3),
        )
        for _ in range(150)
    ]
    size_patterns = ["", "", "", "_", "____", "_____", "2", ".5", "1_.", None]
    requests = [
        (
            n,
            generate_text(4, "%%__"),
            generate_text(2, "%__"),
            rng.choice(size_patterns),
        )
        for n in range(900)
    ]
    requests += [
        (n, name[1:], color, size)
        for n, (name, color, size, *_) in enumerate(stock, 900)
    ]
    requests += [(-1, None, "", ""), (-2, "", "", ""), (-2, "", "", "")]
    requests_df = make_df(at_scale, REQUEST_SCHEMA, *requests).withColumn(
        "pairs", lit("replaced")
    )

    expected = [
        (
            request_id,
            *answer([row for row in stock if all(map(holds, row, search_terms))]),
        )
        for request_id, *search_terms in requests
    ]
    result_df = run_bulk_search(shop(at_scale, stock), requests_df)
    assert sorted_values(result_df, "request matches pairs branch_ids") == sorted(
        expected
    )
    assert sum(matches > 0 for _, matches, *_ in expected) > 300


def test_100k_searches_generate_few_candidates_per_request(spark):
    rng = random.Random(7)
    names = [
        "bota " + "".join(rng.choices("abcdefghijklmnopqrst", k=10))
        for _ in range(5000)
    ]
    stock = [(name, "negro", "5.0", n % 24, n % 3) for n, name in enumerate(names)]
    rows_by_substring = {}
    for row in stock:
        for substring in {
            row[0][start:stop] for stop in range(8, 16) for start in range(stop - 3)
        }:
            rows_by_substring.setdefault(substring, []).append(row)
    search_terms = rng.sample(sorted(rows_by_substring), 90_000) + [
        f"bota {n}" for n in range(10_000)
    ]
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        *[(n, text, "", "") for n, text in enumerate(search_terms)],
    )

    with before_storing(assert_scalable):
        result_df = run_bulk_search(shop(spark, stock), requests_df)
    assert_scalable(result_df)
    assert sorted_values(result_df, "request matches pairs branch_ids") == [
        (n, *answer(rows_by_substring.get(text, [])))
        for n, text in enumerate(search_terms)
    ]
    patterns_df = requests_df.select(contains_pattern(col("model")))
    candidates_df = candidates(patterns_df, make_df(spark, "name string", *names))
    assert candidates_df.count() < 10 * len(search_terms)
