"""CSV export jobs against a brute-force reading of the same lines in Python."""

from __future__ import annotations

from collections import Counter

import pytest

from tabprep.config import RAW_COLUMNS
from tabprep.operators.naming import resolve_names
from tabprep.plans import exports as X
from tests.compare import normalized_rows

BOM = "﻿"


def fields_of(line: str) -> list[str]:
    """Character-by-character split: a field opening with a quote runs to the
    closing quote (doubled quotes inside stand for one); anything between the
    closing quote and the next comma is ignored; other fields are verbatim."""
    if line == "":
        return []
    out, i, n = [], 0, len(line)
    while True:
        value = None
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line.startswith('""', j):
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    value = "".join(buf)
                    break
                else:
                    buf.append(line[j])
                    j += 1
        k = line.find(",", i)
        if value is None:
            value = line[i:] if k < 0 else line[i:k]
        else:
            k = line.find(",", j + 1)
        out.append(value)
        if k < 0:
            return out
        i = k + 1


def brute_parse(rows):
    lines = {(b, n): t for b, n, t in rows}
    headers = {}
    for (b, n), t in lines.items():
        if n == 0:
            names = fields_of(t)
            if names and names[0].startswith(BOM):
                names[0] = names[0][1:]
            headers[b] = [x.lower() for x in names]
    out = []
    for (b, n), t in lines.items():
        if n == 0 or t == "" or b not in headers:
            continue
        f = fields_of(t)
        row = [b, n]
        for c in RAW_COLUMNS:
            pos = headers[b].index(c) if c in headers[b] else None
            v = f[pos] if pos is not None and pos < len(f) else None
            v = None if v == "" else v
            if c == "id" and v is not None:
                try:
                    v = int(v)
                except ValueError:
                    v = None
            row.append(v)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_brute_force(spark, folder, tables):
    d = tables.replace("sf0.01", folder)
    rows = spark.read.parquet(f"{d}/listing_csv_lines.parquet").collect()
    expected = brute_parse([(r.batch_id, r.line_no, r.line) for r in rows])
    got = X.csv_scan(spark, d)
    assert got.columns == ["batch_id", "line_no", *RAW_COLUMNS]
    assert normalized_rows(got.collect()) == normalized_rows(expected)


def test_csv_scan_field_rules(spark):
    # Made-up export lines exercising quoting, short, extra, blank and repeated rows.
    header = "﻿Id,TITLE," + ",".join(RAW_COLUMNS[2:])
    body = [
        (1, 0, header),
        (1, 1, '7,"a ""b"", c",x'),
        (1, 2, '8,\\"NaN\\",  blank  ,' + ",".join(["v"] * 19) + ",extra"),
        (1, 3, ""),
        (1, 4, '7,"a ""b"", c",x'),
        (1, 4, '7,"a ""b"", c",x'),
        (1, 5, 'x9,,'),
    ]
    df = spark.createDataFrame(body, "batch_id bigint, line_no int, line string")
    from tabprep.sources.export_lines import parse_lines

    got = {r.line_no: r for r in parse_lines(df).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[1].id == 7 and got[1].title == 'a "b", c' and got[1].creator == "x" and got[1].source is None
    assert got[2].title == '\\"NaN\\"' and got[2].creator == "  blank  " and got[2].equipment == "v"
    assert got[5].id is None and got[5].title is None


def brute_status(rows):
    lines = {(b, n): t for b, n, t in rows}
    head = {b: len(fields_of(t)) for (b, n), t in lines.items() if n == 0}
    first = {}
    for (b, n), t in sorted(lines.items()):
        if n > 0:
            first.setdefault((b, t), n)
    out = []
    for (b, n), t in lines.items():
        nf = len(fields_of(t))
        if n == 0:
            s = "header"
        elif t == "":
            s = "blank"
        elif first[(b, t)] < n:
            s = "repeat"
        elif b in head and nf < head[b]:
            s = "short"
        elif b in head and nf > head[b]:
            s = "extra"
        else:
            s = "ok"
        if b in head:
            out.append((b, n, nf, s))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_validation_matches_brute_force(spark, folder, tables):
    d = tables.replace("sf0.01", folder)
    rows = spark.read.parquet(f"{d}/listing_csv_lines.parquet").collect()
    expected = brute_status([(r.batch_id, r.line_no, r.line) for r in rows])
    assert normalized_rows(X.csv_line_validation(spark, d).collect()) == normalized_rows(expected)


def test_header_resolution_matches_python_rule(spark, tables):
    d = tables.replace("sf0.01", "sf0.1")
    rows = spark.read.parquet(f"{d}/listing_csv_lines.parquet").filter("line_no = 0").distinct().collect()
    expected = []
    for r in rows:
        h = r.line[1:].split(",") if r.line.startswith(BOM) else r.line.split(",")
        res = resolve_names(h, [(c, c) for c in RAW_COLUMNS])
        ok = len(set(res)) == len(res)
        expected += [(r.batch_id, i, a, b if ok else None) for i, (a, b) in enumerate(zip(h, res))]
    assert normalized_rows(X.rename_fuzzy(spark, d).collect()) == normalized_rows(expected)


def test_resolution_expression_on_tricky_headers(spark):
    from pyspark.sql import functions as F

    from tabprep.operators.naming import resolve_names_expr

    cases = [
        ["Toit-Ouvrant", "x"],
        ["sales_price", "esp"],
        ["sièges_cuir"],
        ["abs", "abs_brake"],
        ["Price", "price"],
    ]
    mapping = [("toit_ouvrant", "Sunroof"), ("esp", "ESP"), ("sieges_cuir", "Leather_seats"),
               ("abs", "X"), ("abs_brake", "Y"), ("price", "P")]
    df = spark.createDataFrame([(c,) for c in cases], "h array<string>")
    got = [r[0] for r in df.select(resolve_names_expr(F.col("h"), mapping)).collect()]
    assert got == [resolve_names(c, mapping) for c in cases]
    assert resolve_names(["Toit-Ouvrant"], mapping) == ["Sunroof"]
    assert resolve_names(["sales_price"], [("esp", "ESP")]) == ["ESP"]
    assert resolve_names(["sièges_cuir"], [("sieges_cuir", "Leather_seats")]) == ["sièges_cuir"]
    assert resolve_names(["abs"], [("abs", "X"), ("abs_brake", "Y")]) == ["X"]


def test_batch_reconciliation_matches_sql(spark, tables, duck):
    from tests.compare import assert_same_rows

    assert_same_rows(X.batch_reconciliation(spark, tables), duck, X.BATCH_RECONCILIATION_SQL)


def test_preprocess_csv_exports_schema(spark, tables):
    out = X.preprocess_csv_exports(spark, tables)
    assert len(out.columns) == 36 and out.count() > 0
    assert Counter(t for _, t in out.dtypes) == Counter({"double": 18, "int": 18})


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_csv_rows_and_line_status_match_reference_sql(spark, tables, folder):
    from tests.compare import assert_same_rows
    from tests.conftest import duck_for

    d = tables.replace("sf0.01", folder)
    con = duck_for(d)
    assert_same_rows(X.csv_scan(spark, d), con, X.CSV_ROWS_SQL)
    assert_same_rows(X.csv_line_validation(spark, d), con, X.LINE_STATUS_SQL)
