"""Count all frequent phrases exactly, using dynamic itemset counting (Brin et al., 1997).

The corpus is partitioned into shards, which are scanned round-robin. Words are counted from the
first step. A longer phrase gets a counter as soon as both of its subphrases (without its last word
and without its first) reach the threshold, even mid-round. A single scan therefore counts phrases
of several lengths, and each counter stops after covering every shard once.

Counters are rows in a Spark table, keyed by phrase text. Tasks receive only a bounded-size hash
table recording the step at which each phrase became frequent. Hash collisions can start a counter
early or unnecessarily, but never change a count.

Most pairs of frequent words are rare, so an initial scan counts all pairs by hash slot and prunes
those whose slot stays below the threshold (Park, Chen and Yu, 1995). This is also just an
optimization, and is less effective once the corpus has several rare pairs per slot.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_count,
    split,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from horma.llm.frames import batch_by_size, repartition_by_keys
from horma.runtime import rolling_table, scratch_scope, settle_as_table

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters. Between them, words are separated by spaces and tabs.
BREAKS = b".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    BREAKS + b"\t", b"." * len(BREAKS) + b" "
).lower()
_LOT_BYTES = 2 * 2**20
_NEVER = 255
_BYTES_PER_SLOT = 32
_BITMAP_BITS = 32_768

# A tally packs a slot's offset within its block (high bits) and its count (low bits) into 32 bits.
_BLOCK_BITS, _TALLY_BITS = 20, 12
_MAX_TALLY = 2**_TALLY_BITS - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The key is the phrase and language joined by a newline, as a single column shuffles much faster.
_COUNTER_SCHEMA = pa.schema(
    {"key": pa.string(), "since": pa.int16(), "count": pa.int64()}
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining phrases of up to `max_words` words that occur at least `min_count` times.

    More `shards` start counting longer phrases sooner but take more steps. `max_slots` limits the
    size in bytes of each of the two broadcast tables. Neither setting changes the result.
    """

    max_words: int = 3
    min_count: int = 10
    shards: int = 3
    max_slots: int = 2**26

    def __post_init__(self):
        if min(self.max_words, self.min_count, self.shards, self.max_slots) < 1:
            raise ValueError(f"All settings must be positive: {self}")
        if self.max_words * self.shards >= _NEVER or self.max_slots > 2**29:
            raise ValueError(f"Too many steps or slots: {self}")


def frequent_phrases(docs: DataFrame, mining: MiningConfig) -> DataFrame:
    """Return each frequent `phrase` per `lang`, with its length in `words` and its exact `count`.

    Texts are scanned in full, A-Z are lowercased, and a phrase's words are joined by a space.
    Occurrences may overlap. The empty phrase holds the total word count of its language. A null
    `lang` becomes "und", a null or empty `text` has no words, and duplicate rows are all counted.
    Other columns are ignored, and empty input returns no rows.
    """
    checkpoint = rolling_table()
    with scratch_scope():
        texts = docs.where(col("text") != "").select(
            coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
            col("text").cast("binary"),
            octet_length("text").alias("bytes"),
            pmod(xxhash64("doc_id", "text"), lit(mining.shards)).alias("shard"),
        )
        shards = settle_as_table(texts, partition_by="shard", compression="zstd")
        return checkpoint(
            _counters_to_phrases(_count_in_rounds(shards, mining, checkpoint)).drop(
                "since"
            )
        )


def _count_in_rounds(
    shards: DataFrame, mining: MiningConfig, checkpoint: Callable
) -> DataFrame:
    """Scan shards round-robin until no counter is active, and return the frequent counters."""
    (total_bytes,) = shards.agg(zeroifnull(F.sum("bytes"))).first()
    frequent_since = np.full(
        min(total_bytes // _BYTES_PER_SLOT + 1, mining.max_slots), _NEVER, np.uint8
    )
    broadcast = shards.sparkSession.sparkContext.broadcast
    pair_slots = 8 * min(total_bytes // (4 * _BYTES_PER_SLOT) + 1, mining.max_slots)
    pairs = broadcast(_frequent_pair_bitmap(shards, pair_slots, mining.min_count))
    counters, step, last_start = None, 0, 0
    while step < last_start + mining.shards:
        table = broadcast(frequent_since)
        texts = shards.where(col("shard") == step % mining.shards).select(
            "lang", "text"
        )
        count_partition = partial(_count_phrases, table, pairs, step, mining)
        shard_counts = texts.mapInArrow(
            count_partition, from_arrow_schema(_COUNTER_SCHEMA)
        )
        counters = checkpoint(_advanced(counters, shard_counts, step, mining))
        table.destroy()
        step += 1

        updated = counters.where(col("since") + mining.shards >= step)
        frequent = _counters_to_phrases(updated.where(col("count") >= mining.min_count))
        extendable = frequent.where(col("words").between(1, mining.max_words - 1))
        newly_frequent = _build_slot_bitmap(extendable, len(frequent_since)) & (
            frequent_since == _NEVER
        )
        if newly_frequent.any():
            frequent_since[newly_frequent] = last_start = step
    pairs.destroy()
    return counters


def _frequent_pair_bitmap(shards: DataFrame, slots: int, min_count: int) -> np.ndarray:
    """Return a bitmap of the hash slots with at least `min_count` word pair occurrences."""

    def count_pair_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_batches(batches):
            _, (_, hashes, is_pair) = words.phrase_hashes(2)
            slot_ids, counts = np.unique(
                _hashes_to_slots(hashes[is_pair], slots), return_counts=True
            )
            tallies = (slot_ids << _TALLY_BITS | np.minimum(counts, _MAX_TALLY)).astype(
                np.uint32
            )
            blocks, starts = np.unique(slot_ids >> _BLOCK_BITS, return_index=True)
            parts = [part.tobytes() for part in np.split(tallies, starts)[1:]]
            yield pa.record_batch(
                {"block": blocks, "tallies": pa.array(parts, pa.binary())}
            )

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for block, parts in groupby(rows, lambda row: row[0].as_py()):
            counts = np.zeros(2**_BLOCK_BITS, np.int64)
            for _, part in parts:
                tallies = np.frombuffer(part.as_py(), np.uint32)
                counts[tallies >> _TALLY_BITS] += tallies & _MAX_TALLY
            bits = np.packbits(counts >= min(min_count, _MAX_TALLY), bitorder="little")
            yield pa.record_batch({"block": [block], "bits": [bits.tobytes()]})

    partial_counts = shards.select("lang", "text").mapInArrow(
        count_pair_slots, "block long, tallies binary"
    )
    by_block = repartition_by_keys(partial_counts, "block").sortWithinPartitions(
        "block"
    )
    bitmap = np.zeros(((slots >> _BLOCK_BITS) + 1, 2**_BLOCK_BITS // 8), np.uint8)
    for block, bits in by_block.mapInArrow(
        aggregate_blocks, "block long, bits binary"
    ).collect():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()[: slots // 8]


def _advanced(
    counters: DataFrame | None, seen: DataFrame, step: int, mining: MiningConfig
) -> DataFrame:
    """Merge in a shard's counts, dropping counters that finish their round below the threshold."""
    last_step = col("since") + mining.shards - 1

    def aggregate_and_prune(df: DataFrame) -> DataFrame:
        counts = df.groupBy("key", "since").agg(F.sum("count").alias("count"))
        return counts.where((col("count") >= mining.min_count) | (last_step > step))

    if counters is None:
        return aggregate_and_prune(seen)
    active = counters.where(last_step >= step)
    finished = counters.where(last_step < step)
    return aggregate_and_prune(seen.union(active)).union(finished)


def _counters_to_phrases(counters: DataFrame) -> DataFrame:
    key_parts = split("key", "\n", 2)
    word_count = regexp_count(key_parts[0], lit("[^ ]+"))
    phrases = counters.select(key_parts[1], key_parts[0], word_count, "count", "since")
    return phrases.toDF("lang", "phrase", "words", "count", "since")


def _build_slot_bitmap(phrases: DataFrame, slots: int) -> np.ndarray:
    """Return a mask of the slots that `phrases` hash to, collecting only one bit per slot."""

    def find_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words(batch["lang"].to_pylist(), batch["phrase"].to_pylist())
            lengths = batch["words"].to_numpy()
            for length, hashes, is_phrase in words.phrase_hashes(
                lengths.max(initial=0)
            ):
                is_full_phrase = is_phrase & (
                    lengths[words.texts[: len(hashes)]] == length
                )
                yield pa.record_batch(
                    {"slot": _hashes_to_slots(hashes[is_full_phrase], slots)}
                )

    bitmaps = (
        phrases.select("lang", col("phrase").cast("binary"), "words")
        .mapInArrow(find_slots, "slot long")
        .groupBy(expr(f"slot DIV {_BITMAP_BITS}"))
        .agg(bitmap_construct_agg(col("slot") % _BITMAP_BITS))
    )
    is_occupied = np.zeros((slots // _BITMAP_BITS + 1, _BITMAP_BITS), bool)
    for bucket, bitmap in bitmaps.collect():
        is_occupied[bucket] = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), bitorder="little"
        )
    return is_occupied.ravel()[:slots]


def _count_phrases(
    table: Broadcast,
    pairs: Broadcast,
    step: int,
    mining: MiningConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count occurrences of the phrases whose counters are active at this step."""
    frequent_since = table.value
    pair_bitmap = pairs.value
    for words in _iter_word_batches(batches):
        since = np.zeros(len(words.codes), np.uint8)
        for length, hashes, is_phrase in words.phrase_hashes(mining.max_words):
            active = np.flatnonzero(
                is_phrase & (since <= step) & (since > step - mining.shards)
            )
            if length == 1:
                yield from words.counted(active, 0, since)
            elif length == 2:
                slots = _hashes_to_slots(hashes[active], 8 * len(pair_bitmap))
                active = active[pair_bitmap[slots >> 3] >> (slots & 7) & 1 > 0]
            yield from words.counted(active, length, since)
            subphrase_since = frequent_since[
                _hashes_to_slots(hashes, len(frequent_since))
            ]
            since = np.maximum(subphrase_since[:-1], subphrase_since[1:])


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator["_Words"]:
    chunk_batches = batch_by_size(
        _iter_text_chunks(batches), lambda chunk: len(chunk[1]), _LOT_BYTES
    )
    return (_Words(*zip(*chunks)) for chunks in chunk_batches)


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield each text's language and normalized bytes, splitting very long texts at delimiters."""
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py().translate(_NORMALIZATION_TABLE)
            start = 0
            while (stop := text.find(b".", start + _LOT_BYTES)) >= 0:
                yield lang, text[start:stop]
                start = stop
            yield lang, text[start:]


class _Words:
    """A flat array of the words in normalized texts, with "." at delimiters and text boundaries."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        padded = [b". %b ." % text.replace(b".", b" . ") for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(padded, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        langs = pa.array(langs).dictionary_encode()
        self.vocabulary = words.dictionary
        self.languages = langs.dictionary
        self.codes = words.indices.to_numpy()
        self.texts = pc.list_parent_indices(word_lists).to_numpy()
        self.langs = langs.indices.to_numpy()[self.texts]

    def phrase_hashes(
        self, longest: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, its n-gram hashes by position, and a mask of delimiter-free ones."""
        word_hashes = (
            _hash_texts(self.vocabulary)[self.codes]
            ^ _hash_texts(self.languages)[self.langs]
        )
        is_word = self.codes != self.codes[0]
        hashes, is_phrase = word_hashes, is_word
        for length in range(1, longest + 1):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER
            yield length, hashes, is_phrase
            hashes = hashes[:-1] + word_hashes[length:]
            is_phrase = is_phrase[:-1] & is_word[length:]

    def counted(
        self, starts: np.ndarray, length: int, since: np.ndarray
    ) -> list[pa.RecordBatch]:
        """Return counter rows for the phrases of `length` words that begin at `starts`."""
        codes = {f"word{n}": self.codes[starts + n] for n in range(length)}
        occurrences = pa.table(
            {"lang": self.langs[starts], "since": since[starts], **codes}
        )
        grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        words = [self.vocabulary.take(counts[name]) for name in codes]
        phrases = pc.binary_join_element_wise(*words or [""], " ")
        keys = pc.binary_join_element_wise(
            phrases, self.languages.take(counts["lang"]), "\n"
        )
        rows = pa.table(
            [keys, counts["since"], counts["count_all"]], _COUNTER_SCHEMA.names
        )
        return rows.cast(_COUNTER_SCHEMA).to_batches(10_000)


def _hashes_to_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes >> 32) * slots >> 32).view(np.int64)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    byte_strings = texts.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
