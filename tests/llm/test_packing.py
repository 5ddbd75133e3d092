import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from horma.llm.frames import read_table
from horma.llm.packing import assemble_sequences, pack_checksums, pack_pieces
from horma.llm.packing_plan import find_exact_fits, plan_packing, solve_repeats
from horma.llm.queries import TOKENIZER, document_pieces, packed_pieces
from horma.llm.tokens import token_pieces
from tests.llm.corpus import documents, generate_text, stored, with_extra_columns
from tests.support import make_df, sorted_values

EDGE_CASE_TEXTS = [
    None,
    "",
    "it's  two\t spaces \r\n\r\n and\x1c 😀 日本語 12,5   ",
    "before <|endoftext|> after",
    "x" * 40_000 + " " * 40_000 + "y",
    generate_text(0, 30_000, "xb").replace("h ", "h \n  "),
]


def tokenizer_file(name: str = TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def filled(pieces: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return token_counts


def assert_valid_packing(pieces: list, texts: dict[int, str | None]) -> None:
    """Assert that every token is in exactly one piece and padding is at most 1%."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    tokens_seen = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (tokens_seen[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    sizes = filled(pieces).values()
    assert max(sizes) == 1024 and sum(sizes) >= 0.99 * 1024 * len(sizes)


def test_packs_all_corpus_tokens_with_low_padding(spark, medium_chain):
    pieces = packed_pieces(spark, medium_chain).collect()
    docs = stored(medium_chain, "documents")
    assert_valid_packing(pieces, {doc["doc_id"]: doc["text"] for doc in docs})
    assert sum(piece.start % 1024 > 0 for piece in pieces) < 0.01 * len(pieces)


def test_packs_corpus_efficiently_without_extra_splits(spark, medium_chain):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = read_table(spark, medium_chain, "documents")
    pieces = pack_pieces(document_pieces(docs), 1024).collect()
    expected = []
    for doc in stored(medium_chain, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (doc["doc_id"], start, len(chunk), chunk.tobytes(), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sizes = filled(pieces).values()
    assert max(sizes) == 1024 and sum(sizes) > 0.98 * 1024 * len(sizes)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_round_trip_for_edge_case_texts(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    pieces = token_pieces(
        documents(spark, *enumerate(EDGE_CASE_TEXTS)), tokenizer_file(name), 256, 7
    )
    unpacked = defaultdict(list)
    for sequence in assemble_sequences(
        pack_pieces(pieces, 256), 256, pad_id=9
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sum(piece.length for piece in sequence.pieces)
        assert ids[n_tokens:] == [9] * (256 - n_tokens)
        for piece in sequence.pieces:
            unpacked[piece.doc_id] += enumerate(
                ids[piece.offset :][: piece.length], piece.start
            )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert sorted(unpacked[doc_id]) == list(enumerate([*ids, 7]))


def test_splits_duplicates_over_half_sequence_length_to_reduce_padding(spark, tmp_path):
    texts = [
        None,
        *[generate_text(0, 300)] * 150,
        *(generate_text(n, 250 + 9 * n) for n in range(50)),
    ]
    documents(spark, *enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = packed_pieces(spark, str(tmp_path)).collect()
    assert all(512 < piece.doc_tokens < 900 for piece in pieces if piece.doc_id == 1)
    assert_valid_packing(pieces, dict(enumerate(texts)))


def test_retokenizes_only_documents_with_split_pieces(spark):
    rows = [(n, generate_text(n, 250 + 9 * n)) for n in range(100)] + [
        (None, generate_text(0, 230))
    ] * 2
    tokenized = []

    def record_and_tokenize(docs):
        tokenized.append(sorted_values(docs, "doc_id"))
        return document_pieces(docs)

    docs = with_extra_columns(documents(spark, *rows), "ids piece")
    packed = pack_checksums(docs, record_and_tokenize, 1024, max_padding=0)
    with_ids = pack_pieces(document_pieces(docs), 1024, max_padding=0)
    assert filled(packed.collect()) == filled(with_ids.collect())
    split_doc_ids = {*sorted_values(packed.where(col("start") % 1024 > 0), "doc_id")}
    assert (
        len(tokenized) == 2
        and {*tokenized[1]} == split_doc_ids
        and 1 < len(split_doc_ids) < 30
    )


@pytest.mark.parametrize("seed", range(4))
def test_zero_max_padding_minimizes_sequence_count(at_scale, seed):
    lengths = np.random.default_rng(seed).integers(5 + 3 * seed, 16, 200).tolist()
    ids = [
        np.arange(n * 16, n * 16 + length, dtype="<u4")
        for n, length in enumerate(lengths)
    ]
    rows = [(n, 100, len(tokens), tokens.tobytes()) for n, tokens in enumerate(ids)]
    pieces = make_df(
        at_scale, "doc_id long, start long, length long, ids binary", *rows
    )
    packed = pack_pieces(
        with_extra_columns(pieces, "head turn room"), 16, max_padding=0
    ).collect()
    reassembled = [b""] * len(ids)
    for piece in sorted(packed):
        assert (piece.start - 100) * 4 == len(reassembled[piece.doc_id])
        assert 0 < piece.length * 4 == len(piece.ids)
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == [tokens.tobytes() for tokens in ids]
    sizes = filled(packed).values()
    assert max(sizes) == 16 and len(sizes) == -(-sum(lengths) // 16)


def test_packs_duplicate_rows_and_skewed_lengths_deterministically(at_scale):
    rows = [(n, 5) for n in range(900)] + [(1, 3)] * 450 + [(None, 3)] * 450
    pieces = with_extra_columns(
        make_df(at_scale, "doc_id long, length int", *rows), "rank lane offset piece"
    )
    packed = pack_pieces(pieces, 8)
    assert filled(packed.collect()) == dict.fromkeys(range(900), 8)
    columns = "doc_id sequence_id offset rank"
    assert sorted_values(packed, columns) == sorted_values(
        pack_pieces(pieces.repartition(3), 8), columns
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        token_pieces(documents(spark), tokenizer_file(), 8, 0), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "length long", 0, 9, None, 8), 8)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10) | st.integers(1, 10**10)))
def test_plan_uses_every_piece_exactly_once(histogram):
    used = Counter()
    for pattern, repeats in plan_packing(histogram, 32).items():
        assert 0 < sum(pattern) <= 32 and repeats > 0
        for length in pattern:
            used[length] += repeats
    assert used == histogram


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    assert plan_packing({4: 1000, 3: 2000}, 10) == {(4, 3, 3): 1000}


def test_solve_repeats_satisfies_kkt_conditions():
    counts = np.random.default_rng(0).integers(1, 10_000, 65) * (np.arange(65) > 0)
    combinations = find_exact_fits(counts > 0)
    repeats = solve_repeats(combinations, counts)
    matrix = (combinations[:, :, None] == np.arange(1, 65)).sum(axis=1)
    negative_gradient = matrix @ (counts[1:] - repeats @ matrix)
    assert repeats.min() >= 0 and negative_gradient.max() < 0.5
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-4
