"""Quality of texts: ordinal regression on graded ratings.

A text's score is a weighted sum of hashed features, its words and the shapes of
its characters.  The grades share these weights and are told apart by ordered
thresholds: the probability of at least grade k is the logistic function of the
score less threshold k.  Expected grades and tail probabilities follow from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text, with_id

FEATURE_BITS = 16
SHAPE_BYTES = 4
# The most rated texts that a model is fitted on.
TRAINING_ROWS = 6_000
STEPS = 300

# Lower-case letters, capitals and digits are alike; other ASCII characters stand for themselves.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their values, which are square roots of shares."""
    shapes = _SHAPES[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    window = np.zeros(max(0, len(shapes) - SHAPE_BYTES + 1), np.uint64)
    for i in range(SHAPE_BYTES):
        window = (window << np.uint64(8)) | shapes[i : i + len(window)]
    hashed = ((window + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
    words = text.lower().split()
    known: dict[str, int] = {}
    # A word that follows itself is a feature of its own, the same for all words.
    named = ["\n" if word == before else word for before, word in zip(["", *words], words)]
    for word in named:
        if word not in known:
            known[word] = crc32(word.encode("utf-8", "replace")) >> (32 - FEATURE_BITS)
    features, values = [], []
    for group in (hashed.astype(np.int64), np.array([known[w] for w in named], dtype=np.int64)):
        if len(group):
            found, counts = np.unique(group, return_counts=True)
            features.append(found)
            values.append(np.sqrt(counts / len(group)))
    return (np.concatenate(features), np.concatenate(values)) if features else (np.zeros(0, np.int64), np.zeros(0))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class GradeModel:
    """Shared feature weights and one threshold for each grade above the lowest."""

    def __init__(self, grades: list[int], weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = grades, weights, thresholds

    def tails(self, text: str) -> np.ndarray:
        """Probabilities of at least each grade above the lowest."""
        features, values = text_features(text)
        return _logistic(self.weights[features] @ values - self.thresholds)

    def expected(self, tails: np.ndarray) -> float:
        return float(self.grades[0] + np.diff(self.grades) @ tails)


def rated_features(rated: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[int]]:
    """Features and ratings of the rows of ``rated``, with columns ``text`` and ``label``, for ``fit_grades``.

    Texts stay with the tasks; a row's features are at most 2 ** (FEATURE_BITS + 1).
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [text_features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.array([f.astype("<i4").tobytes() for f, _ in pairs], pa.binary()),
                pa.array([v.astype("<f8").tobytes() for _, v in pairs], pa.binary())], names=["label", "features", "shares"])

    labelled = rated.select(F.col("label").cast("int").alias("label"), "text").filter("label is not null")
    rows = labelled.mapInArrow(extract, "label int, features binary, shares binary").collect()
    return [(np.frombuffer(r["features"], "<i4"), np.frombuffer(r["shares"], "<f8")) for r in rows], [r["label"] for r in rows]


def fit_grades(pairs: list[tuple[np.ndarray, np.ndarray]], ratings: list[int], steps: int = STEPS,
               penalty: float = 1e-5) -> GradeModel:
    """Maximum likelihood for the ratings of texts with these features, by gradient steps with momentum over all of them."""
    grades = sorted(set(ratings))
    if len(grades) < 2:
        return GradeModel(grades or [0], np.zeros(1 << FEATURE_BITS), np.zeros(0))
    row = np.repeat(np.arange(len(pairs)), [len(f) for f, _ in pairs])
    feature, value = np.concatenate([f for f, _ in pairs]), np.concatenate([v for _, v in pairs])
    level = np.searchsorted(grades, ratings)
    above = np.array([(level >= k).mean() for k in range(1, len(grades))])
    # Thresholds are the first one and the logarithms of the steps between them, which keeps them in order.
    start = np.log((1 - above + 1e-6) / (above + 1e-6))
    point = np.concatenate([np.zeros(1 << FEATURE_BITS), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    size = 1 << FEATURE_BITS
    for step in range(1, steps + 1):
        gaps = np.exp(point[size + 1 :])
        thresholds = point[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, point[feature] * value, minlength=len(pairs))
        tail = _logistic(score[:, None] - thresholds)
        tail = np.hstack([np.ones((len(pairs), 1)), tail, np.zeros((len(pairs), 1))])
        slope = tail * (1 - tail)
        at = np.arange(len(pairs))
        chance = np.maximum(tail[at, level] - tail[at, level + 1], 1e-12)
        by_score = -(slope[at, level] - slope[at, level + 1]) / chance / len(pairs)
        by_threshold = np.zeros(len(grades) + 1)
        np.add.at(by_threshold, level, slope[at, level] / chance / len(pairs))
        np.add.at(by_threshold, level + 1, -slope[at, level + 1] / chance / len(pairs))
        by_threshold = by_threshold[1:-1]
        later = by_threshold[::-1].cumsum()[::-1]
        gradient = np.concatenate([np.bincount(feature, by_score[row] * value, minlength=size) + penalty * point[:size],
                                   later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point = point - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = point[size] + np.concatenate([[0.0], np.cumsum(np.exp(point[size + 1 :]))])
    return GradeModel(grades, point[:size], thresholds)


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``expected_grade`` and ``at_least``, the probabilities of each grade above the lowest.

    A null text counts as empty; every row gives one.  A model that saw a single
    grade expects it of every text.
    """
    schema = with_id(docs, id_col, "expected_grade double, at_least array<double>")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([model.expected(t) for t in tails], pa.float64()),
                pa.array([t.tolist() for t in tails], pa.list_(pa.float64()))], names=schema.fieldNames())

    return id_and_text(docs, id_col, text_col).mapInArrow(grade, schema)
