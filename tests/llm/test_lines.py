import random
from collections import defaultdict

from horma.llm.__main__ import main
from horma.llm.lines import dedup_lines, keep_bitmaps
from horma.llm.queries import deduplicated_lines
from tests.llm.corpus import run_reference_sql, documents, with_extra_columns
from tests.support import assert_results_equal, sorted_values, values

NOTICE = "All rights are reserved."


def test_deduplicated_lines_match_reference_sql(spark, medium_chain):
    expected = run_reference_sql("deduplicated_lines", medium_chain)
    assert_results_equal(deduplicated_lines(spark, medium_chain), expected)


def test_matches_python_reference_on_random_documents(at_scale):
    rng = random.Random(8)
    lines = [f"Line {n} É" + "x" * rng.randint(8, 14) for n in range(900)]
    lines += [NOTICE] * 300 + [""]

    def perturb_line(line: str) -> str:
        return rng.choice([line, line.lower(), f"\t{line} \r", f"{line}\u00a0"])

    texts = [
        [*map(perturb_line, rng.choices(lines, k=rng.randint(1, 140)))]
        for _ in range(50)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text:
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        key = line.encode().strip().lower()
        return (
            len(key.decode()) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    retained = [
        [line for line in text if should_keep(n, line)] for n, text in enumerate(texts)
    ]
    result = dedup_lines(documents(at_scale, *enumerate(map("\n".join, texts))))
    assert sorted_values(result) == [
        (n, "\n".join(retained[n]), len(text), len(text) - len(retained[n]))
        for n, text in enumerate(texts)
    ]


def test_cli_writes_result_to_parquet(spark, small_chain, output):
    main(["deduplicated_lines", small_chain, output])
    assert_results_equal(
        spark.read.parquet(output), run_reference_sql("deduplicated_lines", small_chain)
    )


def test_threshold_boundaries_and_edge_cases(spark):
    short = "é" * 19
    accented = "é" * 20
    infrequent = "only two documents hold this"
    docs = documents(
        spark,
        (1, f" \t{NOTICE.upper()}\r\n{short}\n{accented}\n{infrequent}\n{infrequent}"),
        (2, f"{NOTICE}\n{short}\n{accented}\n{infrequent}"),
        (2, f"first\n{NOTICE}\n{infrequent}"),
        (3, f"{short}\n{accented.upper()}"),
        (4, NOTICE),
        (4, NOTICE),
        (5, f"{NOTICE}\n{accented}\n{NOTICE}\n"),
        (6, None),
        (7, ""),
        (None, NOTICE),
    )
    result = dedup_lines(with_extra_columns(docs, "keep text_hash line n_lines owner"))
    assert sorted_values(result, "doc_id text n_lines n_dropped keep") == [
        (None, NOTICE, 1, 0, "extra"),
        (1, f"{short}\n{infrequent}\n{infrequent}", 5, 2, "extra"),
        (2, f"first\n{infrequent}", 3, 1, "extra"),
        (2, f"{short}\n{infrequent}", 4, 2, "extra"),
        (3, f"{short}\n{accented.upper()}", 2, 0, "extra"),
        (4, "", 1, 1, "extra"),
        (4, "", 1, 1, "extra"),
        (5, f"{NOTICE}\n{accented}\n{NOTICE}\n", 4, 0, "extra"),
        (6, None, 1, 0, "extra"),
        (7, "", 1, 0, "extra"),
    ]


def test_handles_hot_key_and_long_text_without_broadcast(at_scale, monkeypatch):
    monkeypatch.setattr("horma.llm.frames.BROADCAST_BYTES", -1)
    long_doc_lines = [NOTICE if n % 63 == 0 else f"line {n}" for n in range(100_000)]
    rows = [
        (0, "\n".join(long_doc_lines)),
        *((n, f"{NOTICE}\n{n}") for n in range(1, 2000)),
    ]
    deduped = dict(values(dedup_lines(documents(at_scale, *rows)), "doc_id text"))
    assert deduped.pop(0) == "\n".join(
        line for line in long_doc_lines if line != NOTICE
    )
    assert deduped == {n: str(n) for n in range(1, 1999)} | {1999: f"{NOTICE}\n1999"}


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    docs = documents(spark, (1, "x\n" * 130 + NOTICE), (2, NOTICE), (3, NOTICE))
    assert dict(values(keep_bitmaps(docs), "doc_id keep")) == {1: {2: ~4}, 2: {0: ~1}}


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark)).isEmpty()
