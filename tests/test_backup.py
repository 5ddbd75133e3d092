"""Test long INSERT lines and backups. All dumps, including corrupted ones, are synthetic."""

import gzip
import random

import pytest
from horma.sources.dump import parse_insert_tuples
from horma.sources.filesystem import Folder
from horma.sources.text_files import split_lines
from tests.support import make_df, sorted_values, values

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "0",
}
TRICKY_TEXT = "a'),(b\\'); \r\n\x00\x1a INSERT INTO `x` VALUES (1);\\"


def generate_fuzzed_dump(seed: int) -> str:
    """Generate punctuation-heavy INSERT lines; about a third are corrupt, commented out or blank."""
    rng = random.Random(seed)

    def generate_field() -> str:
        tokens = rng.choices(
            ["(", "(", ")", "),(", "\\'", "\\\\", "\\(", ";", "é", "\r"], k=4
        )
        return rng.choice(["NULL", "-1.5", "''", *[f"'{''.join(tokens)}'"] * 3])

    def generate_line() -> str:
        tuples = ",".join(
            f"({generate_field()},{generate_field()})" for _ in range(rng.randint(1, 9))
        )
        text = f"INSERT INTO `t{rng.randrange(3)}` VALUES {tuples};"
        pos = rng.randrange(len(text))
        noise = rng.choice(["", "'", "(", "\\", ";", ",", " "])
        mutations = [
            text[:pos],
            text[:pos] + noise + text[pos + 1 :],
            text + noise,
            f"-- {text}",
            "",
        ]
        return rng.choice([text] * 10 + mutations) + rng.choice(["\n", "\r\n"])

    return (
        "".join(generate_line() for _ in range(60))
        + "INSERT INTO `last` VALUES ('('),(2),(3),(4);"
    )


def test_concatenate_uses_native_filesystem_concat(spark, tmp_path):
    *parts, target = (
        Folder(spark, tmp_path / name) for name in ("c", "a", "b", "joined")
    )
    for name in "abc":
        (tmp_path / name).write_text(name)
    target._files = target._files.getRaw()
    target.concatenate(parts)
    assert (tmp_path / "joined").read_text() == "cab"


def test_parses_strings_with_and_without_sql_delimiters(spark):
    texts = [
        "",
        "a",
        "NULL",
        "NULLS",
        "(",
        ")",
        ")(",
        "),(",
        ",",
        " VALUES (",
        "`",
        "ñ😀",
        ");",
    ]
    content = "".join(
        f"INSERT INTO `t` VALUES ('{text}',NULL),(-1,'{text}');\n" for text in texts
    )
    lines = split_lines(
        make_df(spark, "file_name string, content string", ("a", content))
    )
    assert sorted_values(parse_insert_tuples(lines), "line_no tuple_no fields") == [
        (line_no, tuple_no, fields)
        for line_no, text in enumerate(texts, start=1)
        for tuple_no, fields in [(1, [text, None]), (2, ["-1", text])]
    ]
