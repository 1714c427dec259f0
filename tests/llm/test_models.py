"""Classifiers, neighbours and passages, against brute force and held-out rows; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import neighbours, quality, queries, repeated_passages, toxicity
from tabprep.llm.similar_runs import similar_pairs


def invented(rng, words=60):
    return ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(words)]


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        words = invented(rng)
        if i % 4 == 0:
            words[int(rng.integers(60))] = ["grumblewort", "snarkbag"][i // 4 % 2]
        rows.append((" ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate([*rows, (None, None), ("", 0)])], "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs.filter("doc_id < 300"), partitions=2)
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scored) == 402 and all(0 <= s <= 1 for s in scored.values())
    right = [(scored[i] >= 0.5) == bool(rows[i][1]) for i in range(300, 400)]
    assert np.mean(right) >= 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {400, 401} <= {r.doc_id for r in kept.collect()}
    one_class = toxicity.fit_toxicity(docs.filter("label = 0"), partitions=1)
    assert one_class.score("anything") == pytest.approx(0, abs=1e-9)


def test_grades_are_ordered():
    rng = np.random.default_rng(2)
    texts, ratings = [], []
    for i in range(300):
        words = invented(rng, 40)
        noisy = i % 3 * 15
        texts.append(" ".join(w + "###" * (k < noisy) for k, w in enumerate(words)))
        ratings.append(2 - i % 3)
    model = quality.fit_grades([quality.text_features(t) for t in texts[:240]], ratings[:240])
    assert (np.diff(model.thresholds) > 0).all()
    tails = [model.tails(t) for t in texts[240:]]
    assert all(a >= b for a, b in tails)
    assert np.mean([round(model.expected(t)) == r for t, r in zip(tails, ratings[240:])]) >= 0.9
    one_grade = quality.fit_grades([quality.text_features("a")], [1])
    assert one_grade.expected(one_grade.tails("")) == 1
    assert model.tails("").shape == (2,)


def test_unrated_documents_teach_no_grade(spark, tmp_path):
    """Clean words mark the rated documents' grades; the unrated ones would turn them round."""
    texts = {0: "murk " * 20, 1: "sour " * 20, 2: "fine " * 20}
    docs = [(i, texts[i % 3]) for i in range(300)]
    labels = [(i, i % 3 > 0, i % 3 == 1) if i < 90 else (i, None, i % 3 == 1) for i in range(300)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, None if q is None else int(q), int(t)) for i, q, t in labels],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    graded = {r.doc_id % 3: round(r.expected_grade) for r in queries.quality_grades(spark, str(tmp_path)).collect()}
    assert graded == {0: 0, 1: 1, 2: 2}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, []), (None, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 600, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, near in got.items():
        assert [n[0] for n in sorted(near)] == [1, 2, 3, 4, 5]
        exact = unit @ unit[query]
        want = [i for i in np.lexsort((np.arange(600), -exact.round(12))) if i != query][:5]
        hits += len({n[1] for n in near} & set(want))
        assert all(n[2] == pytest.approx(exact[n[1]]) for n in near)
    assert hits >= 0.9 * 60
    assert [n[1] for n in sorted(got[100])] == [101, 102, 103, 104, 105]
    assert neighbours.nearest_vectors(table.filter("vec_id = 1000"), F.lit(True)).count() == 0


def test_repeated_passages(spark):
    rng = np.random.default_rng(5)
    passage = invented(rng, 52)
    docs = [(i, " ".join([*invented(rng, 30 + 7 * i), *(passage if i < 4 else []), *invented(rng, 20)])) for i in range(8)]
    docs += [(8, None), (9, ""), (10, "short text"), (11, " ".join(["again"] * 90))]
    rows = repeated_passages.find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}
    assert {r.doc_id for r in rows if r.removed} >= {1, 2, 3} and not any(r.removed for r in rows if r.doc_id == 0 and r.keep_id == 0)


def words_found(rows, doc):
    return {w for r in rows if r.doc_id == doc for w in range(r.first_word, r.first_word + r.words)}


def test_repeated_passages_are_reported_in_full_at_every_place(spark):
    rng = np.random.default_rng(7)
    docs, want = [], {}
    for n, length in enumerate([20, 51, 100, 200] * 5):
        passage = invented(rng, length)
        for doc in (2 * n, 2 * n + 1):
            # The second document holds the passage twice.
            text, want[doc] = invented(rng, 25), set()
            for _ in range(1 + doc % 2):
                want[doc] |= set(range(len(text), len(text) + length))
                text += passage + invented(rng, 25)
            docs.append((doc, " ".join(text)))
    rows = repeated_passages.find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {doc: words_found(rows, doc) for doc in want} == want
    assert all(r.removed == (r.doc_id % 2 == 1) and r.keep_id == r.doc_id // 2 * 2 and r.documents == 2 for r in rows)


def test_near_copies_of_passages_are_found_in_full(spark):
    rng = np.random.default_rng(8)
    docs = []
    for n in range(100):
        passage = invented(rng, 52 + 8 * (n % 2))
        changed = [*passage[:26], *invented(rng, 1), *passage[27:]]
        docs += [(2 * n, " ".join(invented(rng, 30) + passage + invented(rng, 30))), (2 * n + 1, " ".join(invented(rng, 40) + changed + invented(rng, 9)))]
    rows = repeated_passages.find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    whole = [words_found(rows, 2 * n + 1) == set(range(40, 92 + 8 * (n % 2))) for n in range(100)]
    assert np.mean(whole) == 1


def test_similar_pairs_connect_what_brute_force_connects():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 120, dtype=np.uint64)
    sets = []
    for _ in range(60):
        changed = base.copy()
        changed[rng.choice(120, int(rng.integers(0, 40)), replace=False)] = rng.integers(0, 1 << 63, 1)
        sets.append(np.unique(changed))
    def components(pairs):
        root = list(range(60))
        for a, b in pairs:
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
        return {frozenset(i for i in range(60) if root[i] == r) for r in root}
    exact = [(a, b) for a in range(60) for b in range(a) if 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))]
    assert components(similar_pairs(sets)) == components(exact)
