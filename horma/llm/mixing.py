"""Mix sources to target weights by upsampling or downsampling whole documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more if a uniform value derived from its hash is below the fractional
part of the rate. Text is never shuffled, and only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from horma.llm.frames import materialize_lookup_table
from horma.operators.ordered import group_ordered, number_rows, total
from horma.runtime import settle_as_table

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for each source's target share of the word count.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, null last. The total target is `budget` times
    the corpus word count. No source is repeated more than `max_repeats` times; any shortfall is
    redistributed among the others by weight. A source meets its target in expectation, and more
    closely the more documents it has. Changing `seed` draws a different sample.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row of `docs` (doc_id, text, source) the number of times given by `plan_mix`.

    All columns are preserved regardless of their names.
    """
    rates = _compute_sampling_rates(_measured(docs), config)
    copies = _sample_copy_count(
        xxhash64("doc.doc_id", "doc.text"), col("rates.rate"), config.seed
    )
    return (
        docs.alias("doc")
        .join(rates.alias("rates"), col("doc.source").eqNullSafe(col("rates.source")))
        .select("doc.*", explode(array_repeat(lit(0), copies.cast("int"))))
        .select("doc.*")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `copies`, `source_size` and `target` per row of `docs`.

    Sizes count words separated by ASCII whitespace, and are 0 for null text. A null source is
    treated like any other, and a source with no words gets no copies. The random draw is a seeded
    hash of id and text, either of which may be null, so reruns are deterministic and duplicate
    rows, which are all counted, get the same number of copies. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    doc_sizes = _measured(docs)
    copies = _sample_copy_count(col("ticket"), col("rate"), config.seed).alias("copies")
    return _join_on_source(
        doc_sizes, _compute_sampling_rates(doc_sizes, config)
    ).select("doc_id", "source", "size", copies, "source_size", "target")


def _measured(docs: DataFrame) -> DataFrame:
    word_count = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    doc_hash = xxhash64("doc_id", "text")
    return settle_as_table(
        docs.select(
            "doc_id", "source", word_count.alias("size"), doc_hash.alias("ticket")
        )
    )


def _sample_copy_count(doc_hash: Column, rate: Column, seed: int) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64(doc_hash, lit(seed).cast("long")), 11) / 2**53
    )
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")


def _join_on_source(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "of_source")
    return doc_sizes.join(renamed, col("source").eqNullSafe(col("of_source"))).drop(
        "of_source"
    )


def _compute_sampling_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return a lookup table of each source's size, target size and sampling rate."""
    return materialize_lookup_table(
        _compute_target_sizes(doc_sizes, config), extra_bytes=octet_length("source")
    )


def _compute_target_sizes(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate by water-filling: each source gets its weight times a common level, up to its limit.

    Sources saturate in order of limit / weight. Assuming a prefix of that order is saturated gives
    a candidate level for the remaining sources, and the highest candidate is the correct level.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(
        source_sizes, "place", [asc_nulls_last("source")]
    ).withColumns(
        {
            "weight": _weight(config.weights),
            "limit": col("source_size") * config.max_repeats,
        }
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = group_ordered(
        sources.where(col("weight") > 0), [], [col("limit") / col("weight"), "place"]
    ).with_preceding(filled=total(col("limit")), served=total(col("weight")))
    candidate_level = try_divide(
        config.budget * (total_words or 0) - col("filled"),
        (total_weight or 0) - col("served"),
    )
    level = running_totals.rows.agg(F.max(candidate_level)).first()[0] or 0.0

    target = least(col("limit").cast("double"), level * col("weight"))
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        ]
        return coalesce(*weight_cases, lit(0.0))
    return lit([float(weight) for weight in weights])[(col("place") - 1) % len(weights)]
