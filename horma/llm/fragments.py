"""Mergeable fragments that align two tokenizations of a byte range.

An alignment group ends at every byte offset where both tokenizers end a token. Ranges rarely start
or stop at such an offset, so a fragment consists of an open prefix, closed groups and an open
suffix. Concatenating two fragments merges the left suffix and the right prefix into one group. This
is associative, with the empty fragment as its identity, so a text's fragments can be tree-reduced.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from horma.llm.tokens import ID_TYPE, Encoder, merge_ranks

SENTENCEPIECE_SPACE = "▁"

# A space not preceded by whitespace is a word boundary, where both tokenizers restart. In UTF-8,
# every whitespace character ends with one of these bytes.
_WHITESPACE_END_BYTES = bytes(
    [*b"\t\n\v\f\r ", *range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)
_BOUNDARY_PATTERN = rb"(?<![%b]) (?=.)" % _WHITESPACE_END_BYTES
_NEXT_BOUNDARY_PATTERN = re.compile(_BOUNDARY_PATTERN, re.DOTALL)
_LAST_BOUNDARY_PATTERN = re.compile(b".*" + _BOUNDARY_PATTERN, re.DOTALL)
_CAN_PRECEDE_BOUNDARY = ~np.isin(np.arange(256), list(_WHITESPACE_END_BYTES))
_WORD_BATCH_SIZE = 1024


class Chunk(NamedTuple):
    """The byte range `start:stop` of a `context` that tokenizes the same alone as in the full text."""

    context: bytes
    start: int
    stop: int


def iter_chunks(text: bytes, chunk_size: int) -> Iterator[Chunk]:
    """Split `text` at multiples of `chunk_size`, at most once between consecutive word boundaries."""
    context_start = start = 0
    stop = chunk_size
    while stop < len(text):
        next_boundary = _NEXT_BOUNDARY_PATTERN.search(text, stop)
        context_stop = next_boundary.start() if next_boundary else len(text)
        yield Chunk(
            text[context_start:context_stop],
            start - context_start,
            stop - context_start,
        )
        if previous_boundary := _LAST_BOUNDARY_PATTERN.match(text, start, stop + 2):
            context_start = previous_boundary.end() - 1
        start = stop
        stop = (context_stop // chunk_size + 1) * chunk_size
    yield Chunk(text[context_start:], start - context_start, len(text) - context_start)


@dataclass(frozen=True, eq=False)
class Tokens:
    """Token `ids` from one tokenizer, with a `closes` mask for tokens that end an alignment group.

    Tokens up to the first group end form the open prefix, and those after the last form the open
    suffix. If no token ends a group, the sequence is open on both sides.
    """

    ids: np.ndarray
    closes: np.ndarray

    @classmethod
    def unpack(cls, ids: bytes, closes: bytes) -> "Tokens":
        ids = np.frombuffer(ids, ID_TYPE)
        bits = np.unpackbits(
            np.frombuffer(closes, np.uint8), count=len(ids), bitorder="little"
        )
        return cls(ids, bits.view(bool))

    @classmethod
    def join(cls, parts: Sequence["Tokens"]) -> "Tokens":
        return cls(
            *map(np.concatenate, zip(*[(part.ids, part.closes) for part in parts]))
        )

    def pack(self) -> tuple[bytes, bytes]:
        return self.ids.tobytes(), np.packbits(self.closes, bitorder="little").tobytes()

    @property
    def group_ends(self) -> np.ndarray:
        """The exclusive end offset of each group, in tokens."""
        return np.flatnonzero(self.closes) + 1

    @property
    def group_numbers(self) -> np.ndarray:
        return np.cumsum(self.closes) - self.closes


@dataclass(frozen=True, eq=False)
class Fragment:
    """The tokens that end in a byte range. `exact` is true if both tokenizers round-trip its bytes."""

    a: Tokens
    b: Tokens
    exact: bool = True

    @classmethod
    def empty(cls, exact: bool = True) -> "Fragment":
        return cls.unpack(b"", b"", b"", b"", exact)

    @classmethod
    def unpack(
        cls,
        a_ids: bytes,
        a_closes: bytes,
        b_ids: bytes,
        b_closes: bytes,
        exact: bool = True,
    ) -> "Fragment":
        return cls(
            Tokens.unpack(a_ids, a_closes), Tokens.unpack(b_ids, b_closes), exact
        )

    @classmethod
    def join(cls, parts: Sequence["Fragment"]) -> "Fragment":
        """Concatenate adjacent fragments. If any is inexact, return an empty, inexact fragment."""
        if not all(part.exact for part in parts):
            return cls.empty(exact=False)
        return cls(
            Tokens.join([part.a for part in parts]),
            Tokens.join([part.b for part in parts]),
        )

    def pack(self) -> tuple[bytes, bytes, bytes, bytes, bool]:
        return *self.a.pack(), *self.b.pack(), self.exact


class _TokenizerAdapter:
    """A tokenizer's encode function and its mapping from token ids to bytes."""

    def __init__(
        self, encode: Callable[[str], Sequence[int]], token_bytes: list[bytes]
    ):
        self._encode = encode
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def ids_of(self, text: bytes) -> np.ndarray:
        return np.asarray(self._encode(text.decode(errors="replace")), ID_TYPE)

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Decode `ids`, returning the concatenated bytes and each token's end offset."""
        _, offset_buffer, data = self._spellings.take(ids).buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(ids) + 1)
        return data[: int(offsets[-1])].to_pybytes(), offsets[1:]

    def tokens_in(self, chunk: Chunk, codes: np.ndarray) -> Tokens:
        """Return the tokens of the chunk's context that end within the chunk's byte range."""
        if chunk.stop - chunk.start < len(chunk.context):
            _, ends = self.spell(codes >> 1)
            codes = codes[(chunk.start < ends) & (ends <= chunk.stop)]
        return Tokens(codes >> 1, codes & 1 > 0)


class TokenizerPair:
    """A `tokenizers` byte-level BPE model (A) and a SentencePiece model that prepends a space (B).

    The model files only need to exist on the driver.
    """

    def __init__(self, a_file: str | os.PathLike, b_file: str | os.PathLike):
        self._definition = Path(a_file).read_text(encoding="utf-8")
        self._ranks = merge_ranks(json.loads(self._definition))
        self._model = Path(b_file).read_bytes()
        if self._ranks is None:
            raise ValueError(f"{a_file} is not a plain byte-level BPE model.")
        pieces = _get_piece_bytes(SentencePieceProcessor(model_proto=self._model))
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(
                f"{b_file} has pieces that reach from one word into the next."
            )

    def fragments(self, chunks: Sequence[Chunk]) -> Iterator[Fragment]:
        """Yield one fragment per chunk. Each chunk's context must start with a space.

        Contexts are split at word boundaries, and each distinct word is tokenized once.
        """
        words, context_offsets = _split_words([chunk.context for chunk in chunks])
        word_is_exact, *word_codes = self._of_words(words.dictionary.to_pylist())
        chunk_is_exact = np.logical_and.reduceat(
            word_is_exact[words.indices], context_offsets[:-1]
        )

        def gather_chunk_codes(codes: pa.LargeListArray) -> list[np.ndarray]:
            ordered_codes = codes.take(words.indices)
            starts = ordered_codes.offsets.to_numpy()[context_offsets[1:-1]]
            return np.split(ordered_codes.values.to_numpy(), starts)

        a, b = self._sides
        for chunk, exact, a_codes, b_codes in zip(
            chunks, chunk_is_exact, *map(gather_chunk_codes, word_codes)
        ):
            # Tokenizer B does not prepend a space to empty text.
            if exact and chunk.context != b" ":
                yield Fragment(a.tokens_in(chunk, a_codes), b.tokens_in(chunk, b_codes))
            else:
                yield Fragment.empty(exact=False)

    def _of_words(self, words: list[bytes]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return whether each word round-trips in both tokenizers, and its A and B token codes."""
        batch_ends = [
            position
            for position, word in enumerate(words, 1)
            if position % _WORD_BATCH_SIZE == 0
            or word[-1] in _WHITESPACE_END_BYTES
            or position == len(words)
        ]
        batches = [
            batch
            for bounds in pairwise([0, *batch_ends])
            for batch in self._runs(words[slice(*bounds)])
        ]
        is_exact, *columns = map(np.concatenate, zip(*batches))
        return is_exact, *(
            pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(counts)], codes)
            for codes, counts in batched(columns, 2)
        )

    def _runs(self, words: list[bytes]) -> Iterator[list[np.ndarray]]:
        """Tokenize words as one batch, bisecting it to isolate words that fail to round-trip.

        Each result holds a round-trip flag per word, then the token codes and per-word token counts
        for A and for B. A token's code is `id << 1`, with the low bit set if it ends a group.
        """
        text = b"".join(words)
        token_ids = [tokenizer.ids_of(text) for tokenizer in self._sides]
        decoded, token_ends = zip(*map(_TokenizerAdapter.spell, self._sides, token_ids))
        if decoded == (text, text):
            is_shared_end = np.bincount(np.concatenate(token_ends)) == 2
            word_ends = np.cumsum([0, *map(len, words)])
            columns = [np.ones(len(words), bool)]
            for ids, ends in zip(token_ids, token_ends):
                columns += [
                    ids << 1 | is_shared_end[ends],
                    np.diff(ends.searchsorted(word_ends, "right")),
                ]
            yield columns
        elif len(words) == 1:
            yield [np.zeros(1, bool), *[np.zeros(0, ID_TYPE), np.zeros(1, int)] * 2]
        else:
            yield from self._runs(words[: len(words) // 2])
            yield from self._runs(words[len(words) // 2 :])

    @cached_property
    def _sides(self) -> tuple[_TokenizerAdapter, _TokenizerAdapter]:
        a = Encoder(self._definition, self._ranks, plain_specials=True)
        b = SentencePieceProcessor(model_proto=self._model)
        bytes_by_id = {rank: token for token, rank in self._ranks.items()}
        a_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return _TokenizerAdapter(a.encode, a_bytes), _TokenizerAdapter(
            lambda text: b.encode(text[1:]), _get_piece_bytes(b)
        )


def _split_words(contexts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words in order, and the word offsets delimiting the contexts."""
    data = np.frombuffer(b"".join(contexts), np.uint8)
    bounds = np.cumsum([0, *map(len, contexts)])
    is_start = np.r_[
        True, (data[1:] == ord(" ")) & _CAN_PRECEDE_BOUNDARY[data[:-1]], True
    ]
    is_start[bounds[1:] - 1] = False
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


def _get_piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    ids = list(range(len(model)))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if is_byte
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )
        for piece, is_byte in zip(model.id_to_piece(ids), model.is_byte(ids))
    ]
