"""Secrets and personal data in whole tables and in texts full of them, against plain Python; invented texts hold made-up data."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from tabprep.llm import personal_data, queries, secrets
from tabprep.llm.corpus import read_corpus
from tabprep.llm.spans import mask, spell


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}


@pytest.mark.parametrize("job, rules", [(queries.secret_spans, SECRETS), (queries.personal_data_spans, PERSONAL)])
def test_whole_table(spark, odd_tables, job, rules):
    want = []
    for row in read_corpus(spark, odd_tables).collect():
        found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, holds)) in enumerate(rules.items())
                 for m in re.finditer(pattern, row.text or "") if holds(m)]
        spelled = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        want.append((row.doc_id, *[sum(f[2] == kind for f in found) for kind in rules], hashlib.sha256(spelled.encode()).hexdigest()))
    got = [tuple(r) for r in job(spark, odd_tables).select("doc_id", *[f"n_{k}" for k in rules], "base_sha256").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_texts_full_of_spans(spark):
    n = 40_000
    text = "".join(f"é jo{i}@mail.example.org token=abcdef{i}\n" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    spans = personal_data.find_personal_data(docs).select(spell("spans").alias("s")).first().s.split(",")
    masked = secrets.mask_secrets(docs, "#").first().text
    # In quadratic time each of the two takes minutes.
    assert time.monotonic() - started < 60
    assert spans == [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"jo\S+", text)]
    assert masked == re.sub(r"token=\S+", "#", text)


def test_masking_overlaps_and_byte_order_marks(spark):
    text = "\ufeffab\ufeffcd😀efgh"
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in [(1, 3), (4, 8), (5, 6), (7, 9), (9, 10)]])
    got = spark.range(1).select(mask(F.lit(text), spans, "_").alias("text")).first().text
    assert got == "\ufeff_\ufeff__h"


def test_context_reaches_over_earlier_spans(spark):
    near, far = "call a@b.org or +1 456 555 2186", "call " + "x " * 40 + "+1 456 555 2186"
    docs = spark.createDataFrame([(1, near), (2, far)], "doc_id long, text string")
    scores = {(r.doc_id, s.kind): s.score for r in personal_data.find_personal_data(docs).collect() for s in r.spans}
    assert scores == {(1, "email"): pytest.approx(0.7), (1, "phone"): pytest.approx(0.9), (2, "phone"): pytest.approx(0.6)}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(empty).count() == secrets.find_secrets(empty).count() == secrets.mask_secrets(empty).count() == 0
