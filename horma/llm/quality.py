"""Score text quality by comparing compression with dictionaries trained on good and bad text."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, exp, octet_length, zeroifnull

from horma.llm.compression import DictionaryCompressor
from horma.llm.frames import sample_per_label
from horma.runtime import scratch_scope, settle_as_table

DICTIONARY_BYTES = 110_000
FRAME_BYTES = 256
TRAINING_FRAME_BYTES = 2048

# Smooth the gain with this many bytes of typical text, so short texts don't get extreme scores.
PRIOR_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a logistic model mapping their gain to a probability."""

    good: bytes
    bad: bytes
    typical_gain: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def saving(self, text: Column) -> Column:
        """Return the bytes saved on the full text by using the good dictionary over the bad."""
        return _make_compression_gain_fn(self.good, self.bad)(text)

    def gain[T: (Column, np.ndarray)](self, bytes_saved: T, text_bytes: T) -> T:
        """Return the bytes saved per byte of text, smoothed toward `typical_gain`."""
        return (bytes_saved + PRIOR_BYTES * self.typical_gain) / (
            text_bytes + PRIOR_BYTES
        )

    def score(self, text: Column) -> Column:
        gain = self.gain(self.saving(text), zeroifnull(octet_length(text)))
        return 1 / (1 + exp(-self.slope * gain - self.intercept))


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_label: int = 1000
) -> QualityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, label); 1 is good and 0 is bad.

    Up to `per_label` documents per class are collected in full, so they must fit in driver memory.
    Two thirds train the dictionaries. The remaining third, reweighted to the true class
    proportions, calibrates the score. Other labels, nulls and empty texts are ignored. If either
    class has no examples, every text gets the same score: the smoothed fraction of good examples,
    or 0.5 if there are no examples at all.
    """
    with scratch_scope():
        valid_labels = labels.where(col("label").isin(0, 1))
        sample = settle_as_table(sample_per_label(docs, valid_labels, per_label))
        examples = sorted(sample.select("label", "place", "text").collect())
        label_counts = Counter(row.label for row in examples)
        if len(label_counts) < 2:
            return QualityModel(
                b"",
                b"",
                intercept=float(np.log((label_counts[1] + 1) / (label_counts[0] + 1))),
            )

        if len({(row.label, row.place % 3 == 0) for row in examples}) == 4:
            examples = [row for row in examples if row.place % 3]
            sample = sample.where(col("place") % 3 == 0)
        model = QualityModel(*_train_dictionaries(examples))
        features = model.saving(col("text")), octet_length("text")
        return _calibrate(
            model, sorted(sample.select("label", "labelled", *features).collect())
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column, the probability that the full `text` is good.

    Rows are scored independently without a shuffle, so duplicates are kept and identical texts get
    the same score. Null and empty texts carry no evidence and get the score of a typical text.
    Empty input returns no rows.
    """
    return docs.withColumn("score", model.score(col("text")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `min_score`, unchanged."""
    return docs.where(model.score(col("text")) >= min_score)


def _make_compression_gain_fn(
    good_dict: bytes, bad_dict: bytes
) -> Callable[[Column], Column]:
    @arrow_udf("long")
    def compute_bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good_compressor = DictionaryCompressor(good_dict, FRAME_BYTES)
        bad_compressor = DictionaryCompressor(bad_dict, FRAME_BYTES)
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.cast(pa.large_binary()))
            yield pa.array(
                [
                    bad_compressor.size(text) - good_compressor.size(text)
                    for text in texts
                ],
                pa.int64(),
            )

    return compute_bytes_saved


def _train_dictionaries(examples: Sequence[Row]) -> tuple[bytes, bytes]:
    """Train the good and bad dictionaries, dropping lines shared across texts as uninformative."""
    doc_frequency = Counter(
        line for text in {row.text for row in examples} for line in {*text.split("\n")}
    )
    texts_by_label = {0: [], 1: []}
    for row in examples:
        unique_lines = (
            line for line in row.text.split("\n") if doc_frequency[line] == 1
        )
        texts_by_label[row.label].append("\n".join(unique_lines).encode())
    return _train_dictionary(texts_by_label[1]), _train_dictionary(texts_by_label[0])


def _train_dictionary(texts: list[bytes]) -> bytes:
    step = TRAINING_FRAME_BYTES
    frames = [
        text[start : start + step]
        for text in texts
        for start in range(0, len(text), step)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, frames, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using all of the text as the dictionary.
        return b"\n".join(texts)


def _calibrate(model: QualityModel, calibration_rows: Sequence[Row]) -> QualityModel:
    """Fit Platt scaling by Newton's method. A small L2 penalty bounds it on separable classes."""
    label, class_size, bytes_saved, text_bytes = np.array(
        calibration_rows, dtype=np.int64
    ).T
    weight = class_size / np.bincount(label)[label]
    weight /= weight.mean()

    typical_gain = np.average(bytes_saved / np.maximum(text_bytes, 1), weights=weight)
    model = replace(model, typical_gain=float(typical_gain))
    gain = model.gain(bytes_saved, text_bytes)
    center, scale = gain.mean(), gain.std() or 1.0
    features = np.column_stack([(gain - center) / scale, np.ones_like(gain)])
    coefficients, l2_penalty = np.zeros(2), 0.02
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (weight * (probs - label)) + l2_penalty * coefficients
        hessian = (
            features.T * weight * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    slope = coefficients[0] / scale
    return replace(
        model, slope=float(slope), intercept=float(coefficients[1] - slope * center)
    )
