"""Frequent phrases against a plain count of all phrases; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tabprep.llm.collocations import find_collocations
from tabprep.llm.corpus import read_corpus

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        inside = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and inside[p] and 100 * inside[p] >= 50 * a):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def run(spark, rows, **more):
    df = spark.createDataFrame([(t, la, 1, "x", 2) for la, t in rows], "text string, lang string, n int, phrase string, shard int")
    return sorted(map(tuple, find_collocations(df.repartition(5), **more).collect()))


@pytest.mark.parametrize("shards, top", [(1, 2000), (3, 2000), (4, 7)])
def test_random_texts(spark, shards, top):
    """A language with most rows, repeated words, and words that become frequent late or early."""
    rnd = random.Random(shards)
    words = [f"w{i}" for i in range(12)] + ["É", "a", "A", "😀", "x y"]
    rows = [(rnd.choice(["en", "en", "en", "de", None]), "".join(
        rnd.choice(words[: rnd.choice([3, 17])]) + rnd.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n"]) for _ in range(60)))
        for _ in range(150)]
    assert run(spark, rows, shards=shards, top=top) == expected(rows, top=top)


def test_odd_texts(spark):
    rows = [("en", None), ("en", ""), (None, " \t\n"), ("", "b c " * 20), ("fr", "one two three, " * 9), ("de", "ja " * 3000), ("it", "sì no. " * 10)]
    got = run(spark, rows)
    assert got == expected(rows)
    assert {r[0] for r in got} == {"", "de", "it"}
    assert run(spark, []) == []


def test_whole_table(spark, odd_tables):
    docs = read_corpus(spark, odd_tables)
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, find_collocations(docs).collect())) == expected(rows)
