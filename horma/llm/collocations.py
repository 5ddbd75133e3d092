"""Collocation extraction: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    expr,
    ifnull,
    lit,
    octet_length,
    sequence,
    split,
    struct,
)

from horma.llm.frames import materialize_lookup_table
from horma.operators.ordered import group_ordered
from horma.runtime import settle_as_table

SCORE_SCALE = 1_000_000


def score_collocations(phrases: DataFrame, subsumed_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases returned by `frequent_phrases`.

    Returns `lang`, `phrase`, the phrase count `a`, the left and right counts `l` and `r` of its
    lowest-scoring split, the language's total word count `n`, and `score`, computed exactly as
    floor(1,000,000 * a^2 / (l * r)). Ties between splits go to the first. A phrase is excluded if a
    longer phrase containing it has at least `subsumed_percent` percent of its count. Empty input
    returns no rows.
    """
    words = split("phrase", " ")
    length = col("words")
    split_pos = col("cut")
    candidates = phrases.where(length > 1).withColumnRenamed("count", "a")

    def select_counts(phrase_alias: str, count_alias: str) -> DataFrame:
        return phrases.select(
            "lang", col("phrase").alias(phrase_alias), col("count").alias(count_alias)
        )

    score = expr(f"{SCORE_SCALE} * a::DECIMAL(19, 0) * a DIV (l::DECIMAL(19, 0) * r)")
    min_score_splits = (
        candidates.join(
            _get_max_superphrase_counts(candidates), ["lang", "phrase"], "left"
        )
        .where(ifnull(100 * col("around") < subsumed_percent * col("a"), lit(True)))
        .withColumn("cut", explode(sequence(lit(1), length - 1)))
        .withColumns(
            {
                "head": _part(words, 1, split_pos),
                "rest": _part(words, split_pos + 1, length),
            }
        )
        .join(select_counts("head", "l"), ["lang", "head"])
        .join(select_counts("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    )
    word_totals = phrases.where(length == 0).select("lang", col("count").alias("n"))
    return min_score_splits.join(
        materialize_lookup_table(word_totals, octet_length("lang")), "lang"
    ).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def get_top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language, with a 1-based `rank` by score, count, then phrase."""
    sort_order = [desc("score"), desc("a"), "phrase"]
    ranked = group_ordered(scored, ["lang"], sort_order).with_rank("rank").rows
    return ranked.where(col("rank") <= top).select(
        "lang", "rank", *scored.drop("lang").columns
    )


def _get_max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return each subphrase with the maximum count (`around`) of any longer candidate containing it."""
    length = col("words")
    subphrase_length = col("inner")
    return settle_as_table(
        candidates.where(length > 2)
        .withColumn("inner", explode(sequence(lit(2), length - 1)))
        .withColumn("first", explode(sequence(lit(1), length - subphrase_length + 1)))
        .groupBy(
            "lang",
            _part(split("phrase", " "), col("first"), subphrase_length).alias("phrase"),
        )
        .agg(F.max("a").alias("around"))
    )


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return array_join(F.slice(words, start, length), " ")
