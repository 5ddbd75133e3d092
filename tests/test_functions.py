import random
import string
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import array, col, collate, collect_list, expr, sort_array

from horma.functions.dates import age_in_years
from horma.functions.domains import column_specs, faults
from horma.functions.enums import CANCELLED, order_status, status_is
from horma.functions.numbers import percent, format_percent, rounded_ratio
from horma.functions.text import (
    fold,
    fold_constant,
    fold_letters,
    fold_letters_constant,
    fold_letters_sql,
)
from horma.sources import schema
from tests.support import make_df, sorted_values, values


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(-unscaled if value < 0 else unscaled).scaleb(-scale)


@pytest.mark.parametrize("scale", [2, 4, 6])
def test_rounded_ratio_avoids_double_rounding(spark, scale):
    rng = random.Random(scale)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-800, 3, 7, 32, 3200])) for _ in range(300)
    ]
    just_below_half = (10**18 // 10**scale - 1, 2 * 10**18)
    df = make_df(spark, "n bigint, d bigint", *pairs, just_below_half)
    for n, d, actual in df.withColumn(
        "r", rounded_ratio(col("n"), col("d"), scale)
    ).collect():
        assert actual == round_half_away_from_zero(Fraction(n, d), scale)


def test_percent_formatting(spark):
    df = make_df(
        spark, "n bigint, d bigint", (3, 4), (-1, 100_000), (-1, 8), (1, 0), (None, 2)
    )
    labels_df = df.select(format_percent(percent(col("n"), col("d"))))
    assert values(labels_df) == ["75.00%", "0.00%", "-12.50%", None, None]


def test_folding_normalizes_only_case_and_accents(spark):
    expected = {
        "ÑANDÚ": "nandu",
        " Cafe\u0301 ": " cafe ",
        "a\tB": "a\tb",
        "ΟΔΌΣ οδός": "οδοσ οδοσ",
        "VIỆT việt": "viet viet",
        "Straße Øre": "strasse ore",
        "ŁUCJA Ǽ ﬁ И\u0306": "lucja ae fi й",
        "👞 신발": "👞 신발",
        "": "",
    }
    df = make_df(spark, "text string", *expected, None)
    assert values(df.select(fold("text"))) == [*expected.values(), None]
    assert {text: fold_constant(text) for text in expected} == expected

    expected |= {"Straße Øre": "straße ore", "ŁUCJA Ǽ ﬁ И\u0306": "lucja æ ﬁ й"}
    for fold_expr in (fold_letters("text"), expr(fold_letters_sql("text"))):
        assert values(df.select(fold_expr)) == [*expected.values(), None]
    assert {text: fold_letters_constant(text) for text in expected} == expected


def test_fold_matches_collation_equality_for_european_letters(spark):
    code_points = [
        *range(0x530),
        *range(0x1E00, 0x1EFA),
        *range(0x1F00, 0x2000),
        *range(0xFB00, 0xFB07),
    ]
    letters = [chr(n) for n in code_points if chr(n).isalpha()]
    decomposed = [unicodedata.normalize("NFD", letter) for letter in letters]
    pairs = map("".join, product(string.ascii_lowercase, repeat=2))
    texts = {*letters, *decomposed, *map(fold_constant, letters), *pairs}
    df = make_df(spark, "text string", *texts)
    members = sort_array(collect_list("text"))
    by_key, by_collation = (
        sorted_values(df.groupBy(key).agg(members.alias("members")), "members")
        for key in (fold("text").alias("key"), collate("text", "UNICODE_CI_AI"))
    )
    assert by_key == by_collation


def test_spark_and_python_folding_match_for_european_letters(spark):
    letters = [chr(n) for n in [*range(0x530), *range(0x1E00, 0x2200)]]
    folded_df = make_df(spark, "text string", *letters).select(fold("text"))
    assert values(folded_df) == [fold_constant(letter) for letter in letters]


def test_statuses_ignore_case_but_not_padding(spark):
    df = make_df(
        spark, "status string", "EN CAMINO", "cancelado", "Cancelado ", "", None
    )
    assert values(df.select(order_status())) == [
        "En camino",
        "Cancelado",
        None,
        None,
        None,
    ]
    assert values(df.select(~status_is(CANCELLED))) == [True, False, True, True, True]


def test_age_increments_on_birthday(spark):
    df = make_df(
        spark, "born date", date(2000, 6, 15), date(2000, 6, 16), date(2025, 6, 16)
    )
    assert values(df.select(age_in_years("born", date(2025, 6, 15)))) == [25, 24, -1]


@pytest.mark.parametrize(
    ("domain", "rule", "fitting", "unfitting"),
    [
        (
            schema.ID,
            "number",
            ["0", "4294967295", "0" * 30 + "1"],
            ["4294967296", "-0", " 1", ""],
        ),
        (schema.QUANTITY, "number", ["-32768", "32767"], ["-32769", "1.0", "9" * 30]),
        (
            schema.MONEY,
            "number",
            ["-99999999.99", "5"],
            ["100000000", "1.234", "1.", ".5"],
        ),
        (schema.SHOE_SIZE, "number", ["99.9", "2"], ["100", "2.25"]),
        (
            schema.DATE,
            "date",
            ["2024-02-29", "1582-10-10"],
            ["2023-02-29", "0000-01-01", "2024-1-1"],
        ),
        (schema.TIME, "time", ["23:59:59"], ["24:00:00", "12:00:60", "12:00:00\n"]),
        (schema.SEX, "enum", ["f", "M"], ["", "FM"]),
        (schema.varchar(2), "length", ["", "👞👞", "é"], ["ab ", "NULL"]),
    ],
)
def test_domain_validation_reports_violated_rules(
    spark, domain, rule, fitting, unfitting
):
    df = make_df(spark, "value string", *fitting, *unfitting, None)
    violated_rules = faults(array("value"), column_specs([schema.Field("c", domain)]))[
        "rule"
    ]
    expected = [[]] * len(fitting) + [[rule]] * len(unfitting) + [["null"]]
    assert values(df.select(violated_rules)) == expected
