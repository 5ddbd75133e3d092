"""Join LIKE patterns to texts through an inverted n-gram index, avoiding a cross join.

A text that matches a pattern contains each of the pattern's literal substrings, and therefore all
of their trigrams. Texts are indexed by trigram, and a pattern is tested only against the posting
list of its rarest one. Shorter literals use n-grams of their own length. Longer literals use longer
n-grams, because the number of trigrams is limited and their posting lists grow with the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    like,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from horma.runtime import settle_as_table

GRAM_LENGTHS = (1, 2, 3, 5, 8)

_LITERAL_RUN = r"(?s)(?:\\.|[^%_\\])++"


def contains_pattern(term: Column) -> Column:
    """Build a LIKE pattern for texts containing `term`, in which a backslash escapes any character.

    Spark allows the backslash only before `%`, `_` and itself, so it is dropped elsewhere.
    """
    pattern = concat(lit("%"), term, lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)|(%)%++", "$1$2$3")


def has_literal(pattern: Column) -> Column:
    """Check whether a pattern has a literal character. Wildcards alone only constrain length."""
    return pattern.rlike("[^%_]")


def matches_like(text: Column, pattern: Column) -> Column:
    """Evaluate LIKE, short-circuiting the most common pattern, `%`, to avoid per-row compiling."""
    return (pattern == "%") | like(text, pattern)


def like_join(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct matching (`pattern`, `text`) pairs, excluding wildcard-only patterns.

    Both inputs must have a single column. Nulls match nothing.
    """
    return candidates(patterns, texts).where(matches_like(col("text"), col("pattern")))


def candidates(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each `pattern` with every `text` that contains its rarest n-gram."""
    text, literal = col("text"), col("stretch")
    literals = regexp_extract_all("pattern", lit(_LITERAL_RUN), 0)
    gram_length = greatest(*[when(F.length(literal) >= n, n) for n in GRAM_LENGTHS])
    pattern_grams = settle_as_table(
        patterns.toDF("pattern")
        .distinct()
        .withColumn("stretch", explode(literals))
        .withColumn("stretch", regexp_replace(literal, r"(?s)\\(.)", "$1"))
        .select("pattern", explode(_ngrams(literal, gram_length)).alias("gram"))
    )
    (used_lengths,) = pattern_grams.agg(collect_set(F.length("gram"))).first()
    text_grams = concat(
        *[_ngrams(text, lit(n)) for n in used_lengths or GRAM_LENGTHS[-1:]]
    )
    postings = settle_as_table(
        texts.toDF("text").distinct().select(text, explode(text_grams).alias("gram"))
    )
    rarest_grams = (
        pattern_grams.join(
            settle_as_table(postings.groupBy("gram").count()), "gram", "left"
        )
        .groupBy("pattern")
        .agg(F.min(struct("count", "gram"))["gram"].alias("gram"))
    )
    return settle_as_table(rarest_grams).join(postings, "gram").drop("gram")


def _ngrams(text: Column, length: Column) -> Column:
    last_pos = F.length(text) - length + 1
    grams = transform(
        sequence(lit(1), last_pos), lambda pos: substring(text, pos, length)
    )
    return when(last_pos > 0, array_distinct(grams)).otherwise(array())
