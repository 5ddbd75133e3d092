"""Tokenize documents and split the token ids into pieces that fit a model's context window."""

import json
import os
import re
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)

_DOCUMENTS_PER_BATCH = 256
_CHUNK_LENGTH = 16_384

# Pre-tokenization pattern of byte-level tokenizers. No pre-token spans an isolated space.
_BYTE_LEVEL_WORD = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def token_pieces(
    docs: DataFrame, tokenizer_file: str | os.PathLike, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split into pieces of `max_length` ids.

    A document's last piece may be shorter. Each piece has its `doc_id`, its `start` and `length`
    within the document's `doc_tokens` ids, and the `ids` as little-endian unsigned 32-bit integers.
    A null or empty text yields only `eos_id`. Every row is treated as a document, even if its id is
    null or duplicated. `tokenizer_file` is a `tokenizers` model file, needed only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = merge_ranks(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, ranks)
        for batch in batches:
            for rows in batched(zip(*batch.columns), _DOCUMENTS_PER_BATCH):
                pieces = []
                for doc_id, text in rows:
                    ids = encoder.encode(text.as_py() or "", eos_id)
                    pieces += _split_into_pieces(doc_id.as_py(), ids, max_length)
                yield pa.record_batch(
                    [list(column) for column in zip(*pieces)], schema=PIECE_SCHEMA
                )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(tokenize, from_arrow_schema(PIECE_SCHEMA))


def _split_into_pieces(
    doc_id: int | None, ids: np.ndarray, max_length: int
) -> Iterator[tuple]:
    for start in range(0, len(ids), max_length):
        piece = ids[start : start + max_length]
        yield doc_id, start, len(piece), piece.tobytes(), len(ids)


class Encoder:
    """Encodes text with a `tokenizers` model, using tiktoken as a fast path where the ids match.

    tiktoken doesn't handle the added tokens or very long words. With `plain_specials`, special
    token strings are encoded as ordinary text.
    """

    def __init__(
        self,
        tokenizer_json: str,
        ranks: dict[bytes, int] | None,
        plain_specials: bool = False,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._fast = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_WORD,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str, *eos_ids: int) -> np.ndarray:
        chunks = _iter_text_chunks(text) if self._fast else [text]
        return np.concatenate(
            [*map(self._ids, chunks), np.array(eos_ids, ID_TYPE)], dtype=ID_TYPE
        )

    def _ids(self, text: str) -> np.ndarray:
        fast_path_safe = len(text) < 2 * _CHUNK_LENGTH and not any(
            token in text for token in self._added
        )
        if self._fast and text and fast_path_safe:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while space := _LONE_SPACE.search(text, start + _CHUNK_LENGTH):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return None

    # In the vocabulary, printable bytes map to themselves and the rest map to U+0100 and up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    unicode_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, unicode_to_byte), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        token.translate(unicode_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }
