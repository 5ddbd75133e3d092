import math
import re
import zlib
from collections import Counter
from statistics import fmean

import pytest
import zstandard

from horma.llm.language import fit_languages, identify_languages
from horma.llm.quality import fit_quality, filter_by_quality, score_quality
from horma.llm.queries import document_languages, quality_model, quality_scores
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    stored,
    with_extra_columns,
)
from tests.support import make_df, sorted_values, values

LABEL_SCHEMA = "doc_id long, label string"


def generate_junk_text(seed: int, num_words: int = 120) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def compressed_size(text: bytes, dictionary: bytes, frame_bytes: int) -> int:
    """Return the total compressed size of the text, using a new compressor for each frame."""
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=frame_bytes, dict_size=len(dictionary), write_dict_id=False
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    frames = (
        text[offset : offset + frame_bytes] + bytes(32)
        for offset in range(0, len(text), frame_bytes)
    )
    return sum(
        len(
            zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            ).compress(frame)
        )
        for frame in frames
    )


def test_quality_model_matches_reference_and_trains_on_full_texts(spark):
    def fit_with_prefix(prefix: str):
        texts = [
            generate_text(n, 900) if n % 2 else generate_junk_text(n, 900)
            for n in range(12)
        ]
        docs = documents(spark, *[(n, prefix + text) for n, text in enumerate(texts)])
        return fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label"))

    model = fit_with_prefix("one " * 50)
    other_model = fit_with_prefix("two " * 50)
    assert model.good != other_model.good and model.bad != other_model.bad

    def reference_score(text: bytes) -> float:
        bytes_saved = compressed_size(text, model.bad, 256) - compressed_size(
            text, model.good, 256
        )
        gain = (bytes_saved + 64 * model.typical_gain) / (len(text) + 64)
        return 1 / (1 + math.exp(-model.slope * gain - model.intercept))

    texts = [
        generate_text(n, 10 * n, "xb" if n % 5 else "xa")
        + generate_junk_text(n, 200 - 10 * n)
        for n in range(21)
    ]
    actual = values(score_quality(documents(spark, *enumerate(texts)), model), "score")
    assert actual == pytest.approx([reference_score(text.encode()) for text in texts])


def test_language_identification_matches_reference_on_full_texts(spark):
    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())

    labels = [(n, name) for n, name in enumerate([*SYLLABLES] * 3)]
    texts = [
        f"First{'z' * n}, {generate_text(n, 800, name)} 12 last{'y' * n}"
        for n, name in labels
    ]
    expected = {}
    for language in SYLLABLES:
        counts = Counter(
            w for n, name in labels if name == language for w in {*tokenize(texts[n])}
        )
        expected[language] = b" %b " % b" ".join(
            sorted(counts, key=lambda w: (counts[w], w))
        )
    dictionaries = fit_languages(
        documents(spark, *enumerate(texts)), make_df(spark, LABEL_SCHEMA, *labels)
    )
    assert dictionaries == expected

    def reference_prediction(text: str) -> tuple:
        normalized = b" %b " % b" ".join(tokenize(text))
        best, second, _ = sorted(
            (compressed_size(normalized, expected[n], 4096), n) for n in expected
        )
        return best[1], pytest.approx(1 - best[0] / second[0])

    mixed_texts = [
        f"{generate_text(n, 100 * n, 'xb')} {generate_text(n, 1000 - 100 * n, 'xc')}"
        for n in range(11)
    ]
    actual = identify_languages(documents(spark, *enumerate(mixed_texts)), dictionaries)
    assert values(actual, "nearest margin") == [
        reference_prediction(text) for text in mixed_texts
    ]


def test_fits_language_with_mostly_null_or_empty_texts(spark):
    texts = {n: [None, "", "12"][n % 3] for n in range(3000)} | {
        7: generate_text(7, 50, "xc")
    }
    labels = [(n, "xc") for n in texts] + [(-1, "xa")]
    docs = documents(spark, *texts.items(), (-1, generate_text(1)))
    labels = make_df(spark, LABEL_SCHEMA, *labels)
    assert list(fit_languages(docs, labels, per_label=5)) == ["xa", "xc"]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(docs, labels, max_languages=1)


def test_quality_recall_on_held_out_documents(spark, medium_chain):
    rows = {row.doc_id: row for row in quality_scores(spark, medium_chain).collect()}
    assert len(rows) == len(stored(medium_chain, "documents"))
    assert all(
        row.held_out == (hash_bucket(row.doc_id, 3) == 1) for row in rows.values()
    )
    correct_by_label = {0: [], 1: []}
    for label in stored(medium_chain, "labels"):
        if rows[label["doc_id"]].held_out:
            correct_by_label[label["quality"]].append(
                rows[label["doc_id"]].predicted == label["quality"]
            )
    assert fmean(correct_by_label[1]) >= 0.97 and fmean(correct_by_label[0]) >= 0.85


def test_held_out_labels_do_not_leak_into_model(spark, tmp_path):
    docs = documents(
        spark,
        *((n, generate_text(n) if n % 2 else generate_junk_text(n)) for n in range(60)),
    )
    models = []
    for flipped in (0, 1):
        labels = [(n, n % 2 ^ flipped * (hash_bucket(n, 3) == 1)) for n in range(60)]
        labels_df = make_df(spark, "doc_id long, quality int", *labels)
        labels_df.write.parquet(f"{tmp_path}/{flipped}/labels.parquet")
        models.append(quality_model(spark, docs, f"{tmp_path}/{flipped}"))
    assert models[0] == models[1]


def test_quality_model_handles_edge_case_rows(spark):
    examples = [
        (n, generate_text(n) if n % 4 else generate_junk_text(n)) for n in range(200)
    ]
    examples += [(1, generate_text(1)), (200, None), (201, ""), (None, "x")]
    labels = [(n, int(n % 4 > 0)) for n in range(203)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
    ]
    model = fit_quality(
        with_extra_columns(documents(spark, *examples), "label place"),
        make_df(spark, "doc_id long, label int", *labels),
        per_label=60,
    )
    rows = [
        (1, generate_text(900)),
        (1, generate_text(900)),
        (None, generate_text(901, 300_000)),
        (2, None),
        (3, ""),
    ]
    rows += [
        (4, generate_junk_text(902)),
        (5, generate_text(903, 500) + generate_junk_text(904, 100_000)),
    ]
    docs = with_extra_columns(documents(spark, *rows), "score label")
    scores = dict(values(score_quality(docs, model), "doc_id score"))
    assert 0 <= scores[4] < 0.1 and 0.9 < scores[1] <= 1 and scores[2] == scores[3]
    filtered_rows = sorted_values(filter_by_quality(docs, model), "doc_id score")
    assert filtered_rows == [(doc_id, "extra") for doc_id in (None, 1, 1, 2, 3)]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 1), (1, 0)], 0.5)]
)
def test_quality_score_falls_back_to_prior_with_uninformative_labels(
    spark, labels, score
):
    docs = documents(spark, (1, "same"), (2, None))
    model = fit_quality(docs, make_df(spark, "doc_id long, label int", *labels))
    assert values(score_quality(docs, model), "score") == pytest.approx([score] * 2)
    assert score_quality(documents(spark), model).isEmpty()


def test_language_accuracy_on_held_out_documents(spark, medium_chain):
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in stored(medium_chain, "documents")
    }
    rows = document_languages(spark, medium_chain).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    assert all(row.held_out == (hash_bucket(row.doc_id, 5) == 0) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_language_identification_handles_edge_case_rows(spark):
    labels = [(n, ["xa", "xb", "xb", "xc"][n % 4]) for n in range(80)]
    examples = [(n, generate_text(n, language=name)) for n, name in labels] + [
        (80, None),
        (None, "x"),
    ]
    labels += [(80, "unseen"), (None, "nameless"), (1, None)]
    dictionaries = fit_languages(
        documents(spark, *examples),
        make_df(spark, "doc_id long, label string", *labels),
    )
    assert list(dictionaries) == ["xb", "xa", "xc"]

    cases = {generate_text(99, 20, name).upper(): (name, name) for name in SYLLABLES}
    cases[generate_text(1, 500) + generate_text(2, 200_000, "xc")] = "xc", "xc"
    cases["日本語"] = "und", "xb"
    cases |= dict.fromkeys([None, "", "12 + 3 😀"], ("und", "und"))
    docs = with_extra_columns(
        documents(spark, *((None, text) for text in [*cases] * 2)), "language margin"
    )
    result = identify_languages(docs, dictionaries)
    assert values(result, "language nearest") == [*cases.values()] * 2


def test_language_is_undetermined_without_training_data(spark):
    dictionaries = fit_languages(
        documents(spark), make_df(spark, "doc_id long, label string")
    )
    result = identify_languages(documents(spark, (1, "word")), dictionaries)
    assert values(result, "nearest") == ["und"]
    assert identify_languages(documents(spark), dictionaries).isEmpty()
