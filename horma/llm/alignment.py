"""Token alignment between two tokenizers, for cross-tokenizer distillation.

Single-chunk texts are aligned without a shuffle. Longer texts are split into byte ranges that are
distributed across tasks, and their fragments are merged by tree reduction; see `fragments`.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from horma.llm.fragments import Chunk, Fragment, TokenizerPair, Tokens, iter_chunks
from horma.llm.frames import batch_by_size, repartition_by_keys
from horma.operators.rows import union_by_name
from horma.runtime import settle_as_table

TOKEN_COLUMNS = ["a_ids", "a_closes", "b_ids", "b_closes"]

# Small row groups keep a reader from loading thousands of long texts at once.
LARGE_ROW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 4 * 2**20}
BATCH_BYTES = 2**20

# Larger tokenization batches have a higher proportion of repeated words.
_TOKENIZE_BATCH_BYTES = 8 * 2**20

# Duplicate rows are aligned once; `copies` records the original row count.
_TEXT_FIELDS = {"doc_id": pa.int64(), "digest": pa.string(), "copies": pa.int64()}
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.string(),
        "depth": pa.int32(),
        "place": pa.int64(),
        "context": pa.binary(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        **_TEXT_FIELDS,
        "place": pa.int64(),
        **dict.fromkeys(TOKEN_COLUMNS, pa.binary()),
        "exact": pa.bool_(),
    }
)


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    chunk_bytes: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Tokenize each document's full `text`, prefixed with a space, and align the two tokenizations.

    Returns `doc_id` and the token columns for each input row. `a_ids` and `b_ids` are packed
    little-endian uint32 values. `a_closes` and `b_closes` are bitmaps, least significant bit first,
    marking the last token of each group. Use `explode_aligned_groups` to unpack them into rows.

    Texts that are null, empty or don't round-trip through both tokenizers have no tokens. Rows with
    null or duplicate IDs are preserved, other columns are ignored, and empty input returns no rows.
    The result is independent of `chunk_bytes` and `fan_in`, the number of fragments per merge.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("A chunk needs a byte, and a step two fragments.")
    prefixed_text = concat(lit(" "), coalesce("text", lit(""))).cast("binary")
    texts = docs.select(col("doc_id").cast("long"), prefixed_text.alias("text"))
    is_long = length("text") > chunk_bytes
    short_texts = texts.where(~is_long).select(
        "doc_id", lit(""), lit(1), lit(0).alias("place"), "text", lit(0), length("text")
    )
    chunks = settle_as_table(
        _split_into_chunks(texts.where(is_long), chunk_bytes, fan_in),
        **LARGE_ROW_WRITE_OPTIONS,
    )

    roots = [_tokenize_chunks(short_texts, tokenizers)]
    for (depth,) in chunks.select("depth").distinct().collect():
        leaves = (
            repartition_by_keys(
                chunks.where(col("depth") == depth), "doc_id", "digest", "place"
            )
            .groupBy("doc_id", "digest", "place", *Chunk._fields)
            .agg(F.count("*").alias("copies"))
        )
        fragments = _tokenize_chunks(
            leaves.select(*_TEXT_FIELDS, "place", *Chunk._fields), tokenizers
        )
        for _ in range(depth):
            fragments = _merge_adjacent_fragments(fragments, fan_in)
        roots.append(fragments)
    return (
        union_by_name(roots)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", *TOKEN_COLUMNS)
    )


def explode_aligned_groups(aligned: DataFrame) -> DataFrame:
    """Explode `align_tokens` output into rows of `doc_id`, 0-based `group_no`, `a_ids` and `b_ids`."""

    def group_token_ids(tokens: Tokens) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.r_[0, tokens.group_ends], tokens.ids.astype(np.int64)
        )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, *packed in iter_rows(batches):
            fragment = Fragment.unpack(*packed)
            a_ids = group_token_ids(fragment.a)
            b_ids = group_token_ids(fragment.b)
            doc_ids = pa.repeat(pa.scalar(doc_id, pa.int64()), len(a_ids))
            columns = [doc_ids, np.arange(len(a_ids)), a_ids, b_ids]
            yield pa.record_batch(columns, ["doc_id", "group_no", "a_ids", "b_ids"])

    schema = "doc_id long, group_no long, a_ids array<long>, b_ids array<long>"
    return aligned.select("doc_id", *TOKEN_COLUMNS).mapInArrow(explode_batches, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Lazily convert record batches to lists of Python values, one row at a time."""
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def row_bytes(row: Iterable) -> int:
    return sum(len(value) if isinstance(value, bytes) else 8 for value in row)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batch_by_size(rows, row_bytes, BATCH_BYTES):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int, fan_in: int) -> DataFrame:
    """Split each text into chunks, tagged with the `depth` of its merge tree."""

    def split_text(doc_id: int | None, digest: str, text: bytes) -> Iterator[tuple]:
        chunks = list(iter_chunks(text, chunk_bytes))
        depth = next(levels for levels in count() if fan_in**levels >= len(chunks))
        return (
            (doc_id, digest, depth, index, *chunk) for index, chunk in enumerate(chunks)
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (chunk for row in iter_rows(batches) for chunk in split_text(*row)),
            _CHUNK_SCHEMA,
        )

    hashed_texts = texts.select("doc_id", sha2("text", 256), "text")
    return hashed_texts.mapInArrow(split_batches, from_arrow_schema(_CHUNK_SCHEMA))


def _tokenize_chunks(chunks: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_rows in batch_by_size(
            iter_rows(batches), row_bytes, _TOKENIZE_BATCH_BYTES
        ):
            keys, batch_chunks = zip(
                *[(row[:-3], Chunk(*row[-3:])) for row in batch_rows]
            )
            rows = (
                (*key, *fragment.pack())
                for key, fragment in zip(keys, tokenizers.fragments(batch_chunks))
            )
            yield from to_record_batches(rows, _FRAGMENT_SCHEMA)

    return chunks.mapInArrow(tokenize, from_arrow_schema(_FRAGMENT_SCHEMA))


def _merge_adjacent_fragments(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Run one level of the tree reduction, merging every `fan_in` adjacent fragments into one."""

    def merge_parts(parts: list[dict]) -> Fragment:
        sorted_parts = sorted(tuple(part.values()) for part in parts)
        return Fragment.join([Fragment.unpack(*packed) for _, *packed in sorted_parts])

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_rows = (
            (*key, *merge_parts(parts).pack()) for *key, parts in iter_rows(batches)
        )
        return to_record_batches(merged_rows, _FRAGMENT_SCHEMA)

    parent = expr(f"place DIV {fan_in}")
    return (
        fragments.groupBy(*_TEXT_FIELDS, parent.alias("parent"))
        .agg(collect_list(struct("place", *TOKEN_COLUMNS, "exact")).alias("parts"))
        .mapInArrow(merge_batches, from_arrow_schema(_FRAGMENT_SCHEMA))
    )
