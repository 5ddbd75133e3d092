"""Helpers for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from horma.definitions import get_definition
from tests.support import make_df

SYLLABLES = {
    "xa": "ka ri mo ten sul ba nor vi la do mes pu".split(),
    "xb": "ströh gäu plitz wach zük fel hemp ög schar twi kno ycht".split(),
    "xc": "да ло ми ран ве сто ку жи пол ня бе тар".split(),
}


def generate_text(seed: int, num_words: int = 120, language: str = "xa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, *rows: tuple[int | None, str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", *rows)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*names.split(), "odd.`name"]}
    )


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_definition(name)).to_arrow_table()


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    while any(components[src] != components[dst] for src, dst in edges):
        for src, dst in edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components
