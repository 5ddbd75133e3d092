"""Test token alignment against a reference that tokenizes without chunking. All text is synthetic."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from horma.llm.alignment import align_tokens, explode_aligned_groups
from horma.llm.fragments import Fragment, TokenizerPair, iter_chunks
from horma.llm.queries import OTHER_TOKENIZER, TOKENIZER, token_alignments
from horma.llm.token_links import link_counts, summarize_links
from tests.llm.corpus import documents, generate_text, stored, with_extra_columns
from tests.support import sorted_values

EDGE_CASE_TEXTS = [
    "a",
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs  ",
    "it's 12345 o'clock <|endoftext|> <s></s><unk> <0x41>",
    "日本語のテキスト　 😀👍🏽   \u0085 x   \x00\x1c ﬁ é",
    "the mark ▁ is read back as a space",
    generate_text(1, 300) + " ▁",
    "=" * 3000 + " " * 200 + "ab" * 900,
    generate_text(2, 500, "xb"),
    generate_text(3, 500, "xc"),
]


def files() -> list[str]:
    return [
        str(Path(os.environ["TOKENIZER_DIR"], name))
        for name in (TOKENIZER, OTHER_TOKENIZER)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=files()[1])


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte.
    a_by_end = dict(
        zip(
            accumulate(len(a_tokenizer.id_to_token(token_id)) for token_id in a_ids),
            a_ids,
        )
    )
    b_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted(a_by_end.keys() | b_by_end.keys()):
        for side, tokens in zip(groups[-1], (a_by_end, b_by_end)):
            side += [tokens[end]] if end in tokens else []
        if end in a_by_end and end in b_by_end:
            groups.append(([], []))
    return groups[:-1]


def reference_summaries(rows: list[tuple]) -> Counter:
    aligned = [reference_groups(text) for _, text in rows]
    links = [
        [link for group in groups for link in product(*group)] for groups in aligned
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def summarize(groups: list, links: list) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )

    return Counter(
        (row[0], *summarize(*alignment))
        for row, *alignment in zip(rows, aligned, links)
    )


def test_token_alignments_match_reference(spark, small_chain):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_chain, "documents")]
    assert Counter(
        sorted_values(token_alignments(spark, small_chain))
    ) == reference_summaries(rows)


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in", "pairs"), [(32_768, 16, 10**6), (50, 4, 0)]
)
def test_edge_cases_match_reference_across_merge_trees_and_join_strategies(
    spark, chunk_bytes, fan_in, pairs
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(4)),
        (10, EDGE_CASE_TEXTS[10]),
        (10, generate_text(5)),
        (0, "a"),
    ]
    docs = with_extra_columns(documents(spark, *rows), "place digest copies row a_ids")
    aligned = align_tokens(docs, TokenizerPair(*files()), chunk_bytes, fan_in)
    assert Counter(
        sorted_values(summarize_links(aligned, pairs))
    ) == reference_summaries(rows)


def test_long_text_groups_match_reference(spark):
    text = generate_text(6, 40_000, "xb")
    aligned = align_tokens(
        documents(spark, (7, text), (8, None)), TokenizerPair(*files()), 4096
    )
    expected = [
        (7, index, *group) for index, group in enumerate(reference_groups(text))
    ]
    assert sorted_values(explode_aligned_groups(aligned)) == expected


def test_fragment_join_is_associative_with_unclosed_groups():
    tokenizer_pair = TokenizerPair(*files())
    rng = random.Random(1)
    alphabet = ["a", "the", " ", " ", "\n", "'s", "é", "日", "1", ".", " ", "　", "᠎"]
    unclosed_count = 0
    for _ in range(300):
        text = "".join([" ", *rng.choices(alphabet, k=rng.randint(1, 40))]).encode()
        parts = [*tokenizer_pair.fragments([*iter_chunks(text, rng.randint(1, 9))])]
        unclosed_count += sum(
            len(part.a.ids) > 0 and not part.a.closes[-1] for part in parts
        )
        (unchunked,) = tokenizer_pair.fragments([*iter_chunks(text, len(text))])
        for side, groups in zip(
            (unchunked.a, unchunked.b), zip(*reference_groups(text.decode()[1:]))
        ):
            assert [
                ids.tolist() for ids in np.split(side.ids, side.group_ends[:-1])
            ] == [*groups]
        left_fold = reduce(lambda acc, part: Fragment.join([acc, part]), parts)
        right_fold = reduce(
            lambda acc, part: Fragment.join([part, acc]), parts[::-1], Fragment.empty()
        )
        assert (
            unchunked.exact
            and left_fold.pack() == right_fold.pack() == unchunked.pack()
        )
    assert unclosed_count > 30


def test_text_without_spaces_is_not_retokenized_per_chunk():
    text = b" " + b"x" * 100_000
    assert sum(len(chunk.context) for chunk in iter_chunks(text, 100)) == 2 * len(text)


def test_all_tied_pairs_are_flagged_as_best(spark):
    (((a_id,), b_ids),) = reference_groups("2019")
    aligned = align_tokens(
        documents(spark, (1, "2019 2019"), (2, "2019")), TokenizerPair(*files())
    )
    assert sorted_values(link_counts(aligned)) == [
        (a_id, b_id, 2, True) for b_id in sorted(b_ids)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_links(align_tokens(documents(spark), TokenizerPair(*files()))).count()
        == 0
    )
