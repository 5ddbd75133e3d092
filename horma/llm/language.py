"""Identify the language of a text by finding the dictionary that compresses it best."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    length,
    sort_array,
    struct,
    when,
)

from horma.llm.compression import DictionaryCompressor
from horma.llm.frames import sample_per_label
from horma.operators.ordered import group_ordered, total
from horma.runtime import scratch_scope, settle_as_table

UNDETERMINED = "und"
DICTIONARY_BYTES = 64_000
FRAME_BYTES = 4096

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_TYPE = pa.struct([("nearest", pa.string()), ("margin", pa.float64())])


def fit_languages(
    docs_df: DataFrame,
    labels_df: DataFrame,
    per_label: int = 1000,
    max_languages: int = 1000,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language in `labels_df` (doc_id, label), most common first.

    Each dictionary holds the words with the highest document frequency in the full texts of up to
    `per_label` documents from `docs_df` (doc_id, text). Null ids, null labels and texts without
    letters are ignored. Every task receives all dictionaries, so more than `max_languages` distinct
    labels raises `ValueError`.
    """

    @arrow_udf("array<binary>")
    def extract_distinct_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[*set(_extract_words(text.as_py()))] for text in texts],
            pa.list_(pa.binary()),
        )

    with scratch_scope():
        valid_docs_df = docs_df.where(col("text").rlike(r"\p{L}"))
        sample_df = settle_as_table(
            sample_per_label(valid_docs_df, labels_df, per_label)
        )
        if sample_df.select("label").distinct().count() > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")
        words_df = sample_df.select(
            "label",
            "labelled",
            explode(extract_distinct_words_udf("text")).alias("word"),
        )
        counts_df = words_df.groupBy(words_df.columns).count()
        ranked_words = group_ordered(
            counts_df, ["label"], [desc("count"), desc("word")]
        )
        word_offsets_df = ranked_words.with_preceding(
            taken=total(length("word") + 1)
        ).rows
        # Put the most frequent words last, where back-references to them take the fewest bits.
        rarest_first = sort_array(collect_list(struct("count", "word")))["word"]
        languages_df = (
            word_offsets_df.where(col("taken") < DICTIONARY_BYTES)
            .groupBy(-col("labelled"), "label")
            .agg(rarest_first)
        )
        return {
            language: b" ".join([b"", *words, b""])[-DICTIONARY_BYTES:]
            for _, language, words in sorted(languages_df.collect())
        }


def identify_languages(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add or replace the `language`, `nearest` and `margin` columns, computed from the full `text`.

    `nearest` is the language whose dictionary gives the smallest compressed size, with ties broken
    by dictionary order. `margin`, from 0 to 1, is the relative size reduction over the runner-up.
    `language` is `nearest`, or "und" if the margin is below `min_margin`. If the text is null or has
    no letters, or there are no dictionaries, both are "und" and the margin is 0. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty
    output.
    """

    @arrow_udf("nearest string, margin double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: DictionaryCompressor(content, FRAME_BYTES)
            for language, content in dictionaries.items()
        }
        for texts in batches:
            yield pa.array(
                [_predict_language(text.as_py() or "", compressors) for text in texts],
                _PREDICTION_TYPE,
            )

    prediction = predict_language_udf("text")
    language_col = when(prediction.margin >= min_margin, prediction.nearest).otherwise(
        UNDETERMINED
    )
    return docs_df.withColumns(
        {
            "language": language_col,
            "nearest": prediction.nearest,
            "margin": prediction.margin,
        }
    )


def _extract_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, dropping ASCII digits and punctuation.

    Case, digits and punctuation reflect the type of document more than its language.
    """
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _predict_language(
    text: str, compressors: Mapping[str, DictionaryCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalized_text = b" ".join([b"", *_extract_words(text), b""])
    sizes = {
        language: compressor.size(normalized_text)
        for language, compressor in compressors.items()
    }
    nearest, *others = sorted(sizes, key=sizes.get)
    return nearest, 1 - sizes[nearest] / sizes[others[0]] if others else 1.0
