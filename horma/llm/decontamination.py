"""Benchmark decontamination: find benchmark questions and answers in training text.

The word n-grams of all benchmark items are compiled into an Aho-Corasick automaton. Each text is
normalised and scanned once within its input partition, and matches are mapped back to offsets in
the original. No text is shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from horma.llm.frames import merge_result_columns, materialize_lookup_table, lower_ascii
from horma.runtime import settle_as_table

# Matches a word after ASCII lowercasing: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# An automaton uses about 50 bytes of memory per pattern character.
MAX_PATTERN_CHARS = 8_000_000

_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN.encode(), bytes([byte])) else ord(" ")
    for byte in bytes(range(256)).lower()
)
_MULTI_SPACE_PATTERN = re.compile("  +")
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(["first_word", "words", "start", "end"], pa.int64())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def build_benchmark_ngrams(
    items: DataFrame, words: int = 10, parts: Sequence[str] = ("text",)
) -> DataFrame:
    """Return distinct (`item_id`, `window`) rows, where `window` is an n-gram of `words` words.

    `parts` lists the question and answer columns; n-grams never span columns. A text shorter than
    `words` produces a single n-gram, and one that is null or has no words produces none.
    """
    tokens = regexp_extract_all(lower_ascii(col("text")), lit(WORD_PATTERN), 0)
    starts = sequence(lit(1), greatest(size("words") - words + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, words), " ")
    )
    return (
        items.select(
            col("item_id").cast("string"), explode(array(*parts)).alias("text")
        )
        .select("item_id", tokens.alias("words"))
        .where(size("words") > 0)
        .select("item_id", explode(ngrams).alias("window"))
        .distinct()
    )


def find_contamination(
    docs: DataFrame, ngrams: DataFrame, max_pattern_chars: int = MAX_PATTERN_CHARS
) -> DataFrame:
    """Scan each document's full `text` for the n-grams from `build_benchmark_ngrams`.

    Adds or replaces these columns:

    - `n_words`: the word count, which is 0 for null or empty text.
    - `passages`: maximal word spans covered by matching n-grams. Each has a 0-based `first_word`,
      a `words` count, and `start` and exclusive `end` code point offsets into the original text.
    - `item_ids`: the matching items' IDs as sorted strings. Items with a null ID contribute to
      passages but aren't listed.

    If `ngrams` is empty, nothing is flagged. Duplicate rows are preserved, and empty `docs` returns
    no rows.

    If the n-grams exceed `max_pattern_chars` in total, they are sharded across automata of about
    that size. Each shard takes one pass over the texts and carries its findings into the next.
    Sharding doesn't affect the result.
    """
    ngrams = settle_as_table(ngrams)
    (total_chars,) = ngrams.agg(zeroifnull(F.sum(length("window")))).first()
    num_shards = max(ceil(total_chars / max_pattern_chars), 1)
    shard = pmod(xxhash64("window", "item_id"), lit(num_shards))

    rows = docs.select(struct("*").alias("doc"), "text")
    digest = sha2("text", 256).alias("digest")
    scan_input = rows.withColumn(
        "earlier", lit(None).cast(from_arrow_type(_FINDINGS_TYPE))
    )
    for shard_id in range(1, num_shards):
        automaton = _broadcast_automaton(ngrams.where(shard == shard_id))
        scanned = scan_input.select(
            digest, _build_findings_column(automaton).alias("earlier")
        )
        previous_findings = materialize_lookup_table(
            scanned.where(size("earlier.passages") > 0).dropDuplicates(["digest"]),
            extra_bytes=length("digest") + length(to_json("earlier")),
        )
        automaton.destroy()
        scan_input = rows.select("*", digest).join(previous_findings, "digest", "left")

    scanned = scan_input.withColumn(
        "found", _build_findings_column(_broadcast_automaton(ngrams.where(shard == 0)))
    )
    result_columns = {name: col(f"found.{name}") for name in _FINDINGS_TYPE.names}
    return scanned.select(merge_result_columns("doc", docs.columns, **result_columns))


def remove_passages(text: Column, passages: Column) -> Column:
    """Remove the `passages` reported by `find_contamination` from `text`."""
    starts = array_prepend(passages["end"], 0)
    ends = array_append(passages["start"], length(text).cast("long"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(clean_segments, ""))


def _broadcast_automaton(ngrams: DataFrame) -> Broadcast:
    """Build and broadcast an automaton, padding patterns with spaces to match whole words only."""
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in (
        ngrams.groupBy("window").agg(collect_set("item_id")).collect()
    ):
        automaton.add_word(f" {ngram} ", (ngram.count(" ") + 1, frozenset(item_ids)))
    automaton.make_automaton()
    return ngrams.sparkSession.sparkContext.broadcast(automaton)


def _build_findings_column(automaton: Broadcast) -> Column:
    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, previous_findings: pa.Array) -> pa.Array:
        findings = [
            _scan_text(text.as_py() or b"", automaton.value, previous.as_py())
            for text, previous in zip(texts.cast(pa.large_binary()), previous_findings)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    # Mark the UDF nondeterministic so a filter on the findings doesn't scan every text twice.
    return scan.asNondeterministic()("text", "earlier")


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, previous_findings: dict | None
) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE).decode(errors="replace")
    collapsed = _MULTI_SPACE_PATTERN.sub(" ", f" {normalized} ")
    item_id_sets = set()

    def iter_match_spans() -> Iterator[tuple[int, int]]:
        word_offset, char_offset = 0, 0
        for end, (num_words, item_ids) in (
            automaton.iter(collapsed) if len(automaton) else ()
        ):
            word_offset = word_offset + collapsed.count(" ", char_offset, end)
            char_offset = end
            item_id_sets.add(item_ids)
            yield word_offset - num_words, word_offset

    spans = _merged(iter_match_spans())
    if previous_findings:
        item_id_sets.add(frozenset(previous_findings["item_ids"]))
        spans += [
            (p["first_word"], p["first_word"] + p["words"])
            for p in previous_findings["passages"]
        ]
        spans = _merged(sorted(spans, key=lambda span: span[1]))
    passages = _map_to_original_offsets(spans, normalized) if spans else []
    return collapsed.count(" ") - 1, passages, sorted(frozenset().union(*item_id_sets))


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by end position."""
    merged = []
    for start, stop in spans:
        while merged and merged[-1][1] >= start:
            start = min(start, merged.pop()[0])
        merged.append((start, stop))
    return merged


def _map_to_original_offsets(
    spans: Sequence[tuple[int, int]], normalized: str
) -> list[tuple]:
    """Map word spans to offsets in the original text, whose character positions `normalized` preserves."""
    in_word = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32) != ord(
        " "
    )
    word_starts, word_ends = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    )
    return [
        (start, stop - start, word_starts[start], word_ends[stop - 1])
        for start, stop in spans
    ]
