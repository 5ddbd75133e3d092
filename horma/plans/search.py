"""Search branch stock by partial match on model name, color and size.

In a pattern, `%` matches zero or more characters and `_` exactly one. An empty string matches
everything and null matches nothing. Matching is case- and accent-insensitive. Sizes are compared
as strings, so `2` matches 2.0, 2.5, 12.0 and 12.5.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from horma.functions.text import fold_letters, fold_letters_constant, fold_letters_sql
from horma.plans import facts
from horma.sources.retail import Source, open_tables

SHOES_VIEW = "searchable_shoes"
STOCK_VIEW = "searchable_stock"


class Search(NamedTuple):
    model: str | None = ""
    color: str | None = ""
    size: str | None = ""


STANDING_SEARCHES = (
    Search("botin"),
    Search("", "c_fe", "2"),
    Search("TENIS", "añil"),
    Search("mo%sín", "MARRON", ".5"),
    Search(None),
)


def register_stock_search(spark: SparkSession, source: Source) -> None:
    """Register the SQL table function `search_stock(model, color, size)` and its views."""
    db = open_tables(spark, source)
    search_columns = {
        "model_text": fold_letters("model"),
        "color_text": fold_letters("color"),
        "size_text": col("size").cast("string"),
    }
    facts.catalog(db).withColumns(search_columns).createOrReplaceTempView(SHOES_VIEW)
    db["branch_stock"].createOrReplaceTempView(STOCK_VIEW)
    pattern_exprs = {
        field: fold_letters_sql(f"wanted_{field}") for field in Search._fields
    }
    conditions = [
        rf"{field}_text LIKE '%' || replace({pattern_expr}, '\\', '\\\\') || '%'"
        for field, pattern_expr in pattern_exprs.items()
    ]
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION search_stock(
            wanted_model STRING, wanted_color STRING, wanted_size STRING
        ) RETURNS TABLE
        RETURN SELECT stock_id, model, color, size, quantity, branch
               FROM {SHOES_VIEW} JOIN {STOCK_VIEW} USING (sku_id)
               WHERE {" AND ".join(conditions)}
               ORDER BY model_text, color_text, size
        """)


def search_stock(
    spark: SparkSession,
    source: Source,
    *,
    searches: Sequence[Search] = STANDING_SEARCHES,
) -> DataFrame:
    """Return the stock rows matching each search, sorted by model, color and size.

    `search_no` is 1-based. All searches are evaluated in a single pass over the catalog, so the
    stock table is scanned only once.
    """
    register_stock_search(spark, source)
    match_exprs = [
        when(_matches(Search(*terms)), n) for n, terms in enumerate(searches, start=1)
    ]
    return (
        spark.table(SHOES_VIEW)
        .withColumn("search_no", explode(array(*match_exprs).cast("array<int>")))
        .where(col("search_no").isNotNull())
        .join(spark.table(STOCK_VIEW), "sku_id")
        .orderBy("search_no", "model_text", "color_text", "size")
        .select("search_no", "stock_id", "model", "color", "size", "quantity", "branch")
    )


def _matches(search: Search) -> Column:
    return (
        _contains("model_text", search.model)
        & _contains("color_text", search.color)
        & _contains("size_text", search.size)
    )


def _contains(column: str, pattern: str | None) -> Column:
    """Check whether a normalized text column contains `pattern`. Backslashes match literally."""
    if pattern is None:
        return lit(False)
    return col(column).like(
        "%" + fold_letters_constant(pattern).replace("\\", "\\\\") + "%"
    )
