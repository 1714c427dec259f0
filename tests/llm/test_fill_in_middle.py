"""Reordered texts against plain Python, text by text; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from tabprep.llm import fill_in_middle as M
from tabprep.llm.corpus import read_corpus

SCHEMA = "doc_id long, text string, id string, form int, output string"


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (n, "plain", None, None, text)
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = ("".join(p) for p in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return (n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def check(rows, texts):
    assert len(rows) == len(texts)
    by_id = dict(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, by_id[r.doc_id])
        assert r.restored == (by_id[r.doc_id] or "")


@pytest.mark.parametrize("group_bytes", [1, 50, M.GROUP_BYTES])
def test_odd_texts(spark, group_bytes, monkeypatch):
    texts = [(1, None), (2, ""), (3, "\n"), (4, "\n\n\n"), (5, "one line"), (6, "é\n😀\nx"), (7, "a <P> b\nc"), (8, "<"),
             (9, "<P"), (10, ">\n<M>"), (11, "x\n" * 5000), (None, "no\nid\n"), (12, "ends with <S"), (13, "P>\nstarts\n"),
             (14, "\r\n\ta\r\n"), (15, "<p>\n<s>\n")]
    texts += [(100 + i, "\n".join("é" * j for j in range(i))) for i in range(40)]
    df = spark.createDataFrame([(i, t, "x", 3, "y") for i, t in texts], SCHEMA)
    arranged = M.fill_in_middle(df.repartition(2))
    check(M.restore_texts(arranged).collect(), texts)
    # The same in one process, where the size of the groups can be changed.
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(M, "GROUP_BYTES", group_bytes)
    rows = {r.doc_id: r for r in arranged.collect()}
    outputs = pa.array([rows[i].output for i, _ in texts])
    moved = np.array([rows[i].form != "plain" for i, _ in texts])
    back = [M._text_array(*M.put_back(d, o, moved[a:b])) for a, b, d, o in M._groups(outputs)]
    assert pa.concat_arrays(back).to_pylist() == [t or "" for _, t in texts]


def test_whole_table_and_repeated_rows(spark, odd_tables):
    docs = read_corpus(spark, odd_tables)
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = M.restore_texts(M.fill_in_middle(docs.unionByName(docs.limit(5)))).collect()
    assert len(got) == docs.count() + 5
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_share_of_reordered_texts_and_no_rows(spark):
    df = spark.createDataFrame([(i, "a\nb") for i in range(2000)], "doc_id long, text string")
    forms = {r.form: r["count"] for r in M.fill_in_middle(df, percent=40, suffix_first_percent=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 1200) < 120 and abs(forms["spm"] - 200) < 80
    assert M.restore_texts(M.fill_in_middle(df.limit(0))).count() == 0
