"""Toxicity of texts: a linear classifier on character n-grams scaled by log-count ratios.

For every hashed n-gram the labelled texts give the ratio of its share among
toxic texts to its share among the others.  A logistic regression then learns
one weight for each n-gram whose ratio is telling, on features that are the
log ratio where the n-gram occurs and 0 elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text, with_id

# Lengths in characters of the n-grams, and the logarithm of the number of hashed features.
NGRAM_SIZES = (4, 5, 6)
FEATURE_BITS = 20
# Features that the regression weighs: those whose counts differ most between the classes.
KEPT_FEATURES = 20_000
# The most labelled texts that a model is fitted on.
TRAINING_ROWS = 12_000

# An n-gram is a number in this base, modulo 2 ** 64, with its characters as digits.
_BASE = np.uint64(0x110001)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_features(text: str) -> np.ndarray:
    """Hashed n-grams of the lower-cased text, between blanks, in text order and with repeats."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    found = []
    window = np.zeros(len(data), np.uint64)
    for size in range(1, min(max(NGRAM_SIZES), len(data)) + 1):
        window = window[: len(data) - size + 1] * _BASE + data[size - 1 :]
        if size in NGRAM_SIZES:
            found.append(((window + np.uint64(size)) * _MIX) >> np.uint64(64 - FEATURE_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


class ToxicityModel:
    """Weights of hashed n-grams; ``scores`` gives probabilities of the toxic class."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self, text: str) -> float:
        features = ngram_features(text)
        telling = np.unique(features[self.weights[features] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[telling].sum() + self.intercept, -500, 500))))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature the numbers of toxic and of other texts of this task that have it."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            counts[int(label)][np.unique(ngram_features(text))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1][seen]), pa.array(counts[0][seen])],
                                     names=["feature", "toxic", "other"])


def fit_toxicity(labelled: DataFrame, partitions: int = 8) -> ToxicityModel:
    """Fit on ``labelled``: a column ``text`` and a column ``label`` of 0 and 1.

    Rows with a null label are left out.  If one class has no rows, every text
    gets the same score: 1 if all labels are 1, otherwise 0.
    """
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))
    rows = rows.filter(F.col("label").isin(0.0, 1.0)).repartition(partitions).persist()
    try:
        sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        weights = np.zeros(1 << FEATURE_BITS)
        if len(sizes) < 2:
            return ToxicityModel(weights, 500.0 if 1.0 in sizes else -500.0)
        toxic_share = (F.col("toxic") + 1) / F.lit(sizes[1.0] + 2.0)
        other_share = (F.col("other") + 1) / F.lit(sizes[0.0] + 2.0)
        # A two-sample test of proportions ranks the features by how surely the classes differ.
        pooled = (F.col("toxic") + F.col("other") + 2) / F.lit(sizes[1.0] + sizes[0.0] + 4.0)
        telling = (
            rows.mapInArrow(_count_ngrams, "feature long, toxic long, other long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .select("feature", F.log(toxic_share / other_share).alias("ratio"),
                    ((toxic_share - other_share) ** 2 / (pooled * (1 - pooled) + 1e-9)).alias("differs"))
            .orderBy(F.desc("differs"), "feature").limit(KEPT_FEATURES).collect()
        )
        features = np.array(sorted(r["feature"] for r in telling))
        ratio_of = {r["feature"]: r["ratio"] for r in telling}
        ratios = np.array([ratio_of[f] for f in features.tolist()])

        weighed = np.zeros(1 << FEATURE_BITS, dtype=bool)
        weighed[features] = True

        @F.udf(VectorUDT())
        def scaled(text):
            found = ngram_features(text)
            present = np.unique(found[weighed[found]])
            at = np.searchsorted(features, present)
            return SparseVector(len(features), at, ratios[at])

        training = rows.select("label", scaled("text").alias("features")).persist()
        try:
            fitted = LogisticRegression(regParam=0.01, standardization=False, maxIter=60).fit(training)
        finally:
            training.unpersist()
        weights[features] = fitted.coefficients.toArray() * ratios
        return ToxicityModel(weights, float(fitted.intercept))
    finally:
        rows.unpersist()


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, usable, rows: int = TRAINING_ROWS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``rows`` labelled texts, drawn by a hash of the id, as columns ``text`` and ``label``.

    ``usable`` is a condition on the id column that a row must meet.  Ids with
    contradicting labels count once, with the larger label.
    """
    drawn = (labels.filter(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(rows))
    # The drawn rows are few by their limit, so every task can hold them.
    return id_and_text(docs, id_col, text_col).join(F.broadcast(drawn), "id").select("text", "label")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1, for every row; a null text counts as empty."""
    schema = with_id(docs, id_col, "score double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.fieldNames())

    return id_and_text(docs, id_col, text_col).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, from_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``from_score`` or more; a null text counts as empty."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array([model.score(text or "") < from_score for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
