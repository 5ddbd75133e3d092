"""Run a table of shoe searches as a single batch.

In a search term, `%` matches any sequence of characters, `_` matches exactly one, and a backslash
escapes the next character. Matching ignores case and accents, and sizes are matched as strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    length,
    lit,
    repeat,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from horma.functions.text import fold_letters
from horma.operators.patterns import (
    contains_pattern,
    matches_like,
    has_literal,
    like_join,
)
from horma.operators.rows import union_by_name
from horma.plans import facts
from horma.plans.search import Search
from horma.runtime import settle_as_table
from horma.sources.schema import Tables

_PATTERNS = {field: f"{field}_pattern" for field in Search._fields}


def run_bulk_search(db: Tables, requests: DataFrame) -> DataFrame:
    """Add stock availability to each request, based on its `model`, `color` and `size` terms.

    `matches` counts the stock rows whose model name, color and size contain those terms. `pairs`
    sums their positive quantities, and `branch_ids` lists the branches with those pairs, ascending.
    An empty term matches everything and null matches nothing. All request rows and their other
    columns are preserved, but duplicate searches are evaluated only once.
    """
    patterns = {
        name: contains_pattern(fold_letters(col(field).cast("string")))
        for field, name in _PATTERNS.items()
    }
    normalized = settle_as_table(requests.withColumns(patterns))
    searches = settle_as_table(normalized.select(*patterns).dropna().distinct())
    in_stock_branch = when(col("pairs") > 0, col("branch_id"))
    results = (
        _match_stock_groups(searches, _build_stock_groups(db))
        .select(*patterns, inline("branches"))
        .groupBy(*patterns)
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("pairs").alias("pairs"),
            sort_array(collect_set(in_stock_branch)).alias("branch_ids"),
        )
    )
    result = struct("matches", "pairs", "branch_ids").alias("_answer")
    defaults = {"matches": lit(0), "pairs": lit(0), "branch_ids": array()}
    return (
        normalized.join(
            settle_as_table(results.select(*patterns, result)), list(patterns), "left"
        )
        .withColumns(
            {name: coalesce(f"_answer.{name}", val) for name, val in defaults.items()}
        )
        .drop("_answer", *patterns)
    )


def _build_stock_groups(db: Tables) -> DataFrame:
    """Group stock by normalized model name, color and size, with one entry per branch."""
    catalog = facts.catalog(db).select(
        "sku_id",
        fold_letters("model").alias("model"),
        fold_letters("color").alias("color"),
        col("size").cast("string"),
    )
    stock = db["branch_stock"].selectExpr(
        "sku_id", "branch_id", "1 AS matches", "greatest(quantity, 0) AS pairs"
    )
    return _aggregate_by_branch(stock.join(catalog, "sku_id"))


def _aggregate_by_branch(stock: DataFrame) -> DataFrame:
    return settle_as_table(
        stock.groupBy(*Search._fields, "branch_id")
        .agg(F.sum("matches").alias("matches"), F.sum("pairs").alias("pairs"))
        .groupBy(*Search._fields)
        .agg(collect_list(struct("branch_id", "matches", "pairs")).alias("branches"))
    )


def _match_stock_groups(searches: DataFrame, groups: DataFrame) -> DataFrame:
    """Match searches to stock groups, joining on the first field whose pattern has a literal.

    Earlier fields only constrain length, so groups with equal-length values in those fields are
    merged first. This keeps a color-only search from fanning out to every model of that color.
    """
    candidates = []
    for field, pattern in _PATTERNS.items():
        is_selective = has_literal(col(pattern))
        if not (selective := searches.where(is_selective)).isEmpty():
            pairs = like_join(selective.select(pattern), groups.select(field)).toDF(
                pattern, field
            )
            candidates.append(
                settle_as_table(selective.join(pairs, pattern)).join(groups, field)
            )
        if (searches := searches.where(~is_selective)).isEmpty():
            break
        masked = groups.withColumn(field, repeat(lit(" "), length(field)))
        groups = _aggregate_by_branch(
            masked.select(*Search._fields, inline("branches"))
        )

    # The remaining searches only constrain length, and sizes have few possible lengths.
    min_length = length(replace(_PATTERNS["size"], lit("%")))
    by_length = groups.withColumn("length", explode(sequence(lit(0), length("size"))))
    candidates.append(
        searches.withColumn("length", min_length).join(by_length, "length")
    )
    matches = union_by_name(candidates)
    for field, pattern in _PATTERNS.items():
        matches = matches.where(matches_like(col(field), col(pattern)))
    return matches
