"""Operator behaviour on small hand-built rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabprep.config import DEFAULT_TERMS, PipelineConfig, default_config, slugify
from tabprep.operators import casting, cleaning, encoding, features, naming, profiling
from tabprep.plans import stages
from tabprep.sources.csv_files import read_csv


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


DATES = [
    ("05/01/2024 09:05", 6, 1, 362),
    ("06/01/2024 00:00", 7, 1, 361),
    ("07/01/2024 12:00", 1, 0, 360),
    ("29/02/2024 23:59", 5, 0, 307),
    ("02/01/2025 00:00", 5, 0, -1),
    ("31/02/2024 10:00", None, None, None),
    ("5/1/2024 9:05", None, None, None),
    ("hier", None, None, None),
    (None, None, None, None),
]


def test_date_features(spark, ansi):
    df = spark.createDataFrame([(d[0],) for d in DATES], "publication_date string")
    out = features.date_features(df, as_of="2025-01-01").collect()
    got = [(r.publication_date, r.publication_Weekday, r.Is_Weekend, r.Days_since_posted) for r in out]
    assert got == DATES
    assert out[3].publication_Year == 2024 and out[3].publication_Month == 2 and out[3].publication_Day == 29


def test_weekend_days_are_a_parameter(spark):
    df = spark.createDataFrame([("06/01/2024 00:00",), ("07/01/2024 00:00",), ("05/01/2024 00:00",)], "d string")
    got = [r.Is_Weekend for r in features.weekend_flag(df, "d", (7, 1), fmt="dd/MM/yyyy HH:mm").collect()]
    assert got == [1, 1, 0]


def test_parse_timestamp_reads_text_as_utc(spark):
    df = spark.createDataFrame([("05/01/2024 09:05",)], "d string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        parsed = features.parse_timestamp(df, "d", output="t")
        parts = features.calendar_parts(parsed, "t").collect()[0]
        utc = parsed.select(F.date_format(F.to_utc_timestamp("t", "Europe/Paris"), "yyyy-MM-dd HH:mm").alias("u"))
        assert utc.collect()[0].u == "2024-01-05 09:05"
        assert (parts.publication_Day, parts.publication_Weekday) == (5, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_reader_dialect(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('i,v\n4,\n5,""\n7\n8,x,extra\n', encoding="utf-8")
    got = [(r.i, r.v) for r in read_csv(spark, str(path)).orderBy("i").collect()]
    assert got == [(4, None), (5, None), (7, None), (8, "x")]


def test_drop_columns_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2)], "ID int, b int")
    assert cleaning.drop_columns(df, "id").columns == ["ID", "b"]
    assert cleaning.drop_columns(df, ["ID", "zz"]).columns == ["b"]


def test_select_columns_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2)], "brand int, b int")
    assert cleaning.select_columns(df, ["b", "brand"]).columns == ["b", "brand"]
    with pytest.raises(KeyError):
        cleaning.select_columns(df, ["Brand"])


def test_nullify_sentinel(spark, ansi):
    # Made-up cells: escaped sentinels, look-alikes that must survive.
    cells = ['\\"NaN\\"', 'x \\"nan\\"', '\\"NAN\\" ', "NaN", '"NaN"', "Nantes", "", None]
    df = spark.createDataFrame([(c, 1) for c in cells], "s string, n int")
    got = [r.s for r in cleaning.nullify_sentinel(df).collect()]
    assert got == [None, None, None, "NaN", '"NaN"', "Nantes", "", None]
    again = cleaning.nullify_sentinel(cleaning.nullify_sentinel(df))
    assert [r.s for r in again.collect()] == got


def test_drop_missing_rows_and_null_counts(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (None, "a"), (1.0, ""), (2.0, "NaN")], "d double, s string")
    assert [(r.d, r.s) for r in cleaning.drop_missing_rows(df).collect()] == [(1.0, ""), (2.0, "NaN")]
    assert {r.column_name: r.n_null for r in profiling.null_counts(df).collect()} == {"d": 1, "s": 0}
    empty = df.limit(0)
    assert {r.column_name: r.n_null for r in profiling.null_counts(empty).collect()} == {"d": 0, "s": 0}


def test_keyword_flags(spark):
    texts = ["SIÈGES CUIR, abs", "Grand espace", "Camera de recul", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "equipment string")
    rows = features.keyword_flags(df, DEFAULT_TERMS).collect()
    on = [{k for k, v in r.asDict().items() if v is True} for r in rows]
    assert on == [{"sieges_cuir", "abs"}, {"esp"}, set(), set(), set()]
    assert all(v is not None for r in rows for k, v in r.asDict().items() if k != "equipment")


def test_keyword_flag_names_must_not_collide(spark):
    df = spark.createDataFrame([("x", True)], "equipment string, abs boolean")
    with pytest.raises(ValueError):
        features.keyword_flags(df, DEFAULT_TERMS)


def test_slugs_fold_accents():
    assert [slugify(t.keyword) for t in DEFAULT_TERMS] == [t.slug for t in DEFAULT_TERMS]
    assert slugify("Sièges cuir", fold_accents=False) == "sièges_cuir"


def test_flags_to_int_and_cast_to_double(spark, ansi):
    df = spark.createDataFrame([(True, "12"), (False, "1e3"), (None, "NaN"), (True, "8 CV"), (False, "1,5"),
                                (True, " -0.5 "), (True, "5d"), (True, "inf"), (True, "Infinity")], "f boolean, t string")
    out = casting.cast_to_double(casting.flags_to_int(df, ["f", "absent"]), ["t"]).collect()
    assert [r.f for r in out[:3]] == [1, 0, None]
    vals = [r.t for r in out]
    assert vals[:2] == [12.0, 1000.0] and vals[2] != vals[2]
    assert vals[3:] == [None, None, -0.5, None, None, float("inf")]


def test_label_encode_ranks_and_ties(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "Z", "é", "c"]], "v string")
    codes = {r.v: r.v_code for r in encoding.label_encode(df, ["v"], suffix="_code").collect()}
    assert codes == {"a": 0.0, "b": 1.0, "Z": 2.0, "c": 3.0, "é": 4.0}
    ints = spark.createDataFrame([(10,), (9,), (10,), (9,)], "n int")
    assert {r.n: r.n_code for r in encoding.label_encode(ints, ["n"], suffix="_code").collect()} == {10: 0.0, 9: 1.0}


def test_label_encode_matches_string_indexer(spark, tables):
    from pyspark.ml.feature import StringIndexer

    from tabprep.plans import listing_jobs

    feat = listing_jobs.feature_stage(spark, tables).select("model", "condition")
    ours = encoding.label_encode(feat, ["model", "condition"], suffix="_code")
    for c in ("model", "condition"):
        ml = StringIndexer(inputCol=c, outputCol="ml").fit(feat).transform(feat).select(c, "ml").distinct()
        joined = ours.select(c, f"{c}_code").distinct().join(ml, c)
        assert joined.filter(F.col(f"{c}_code") != F.col("ml")).count() == 0


def test_label_encode_moves_codes_to_the_end(spark):
    df = spark.createDataFrame([("a", 1, "x")], "c1 string, n int, c2 string")
    assert encoding.label_encode(df, ["c2", "c1"]).columns == ["n", "c2", "c1"]


def test_label_encode_fails_on_null(spark):
    df = spark.createDataFrame([("a",), (None,)], "v string")
    with pytest.raises(Exception):
        encoding.label_encode(df, ["v"]).collect()


def test_saved_vocabulary_reserves_a_code(spark):
    vocab = encoding.fit_vocabulary(spark.createDataFrame([("a",), ("a",), ("b",)], "v string"), ["v"])
    df = spark.createDataFrame([("b",), ("zz",), (None,)], "v string")
    assert [r.v_code for r in encoding.apply_vocabulary(df, ["v"], vocab).collect()] == [1.0, 2.0, 2.0]


def test_vocabulary_is_counted_only_for_reserved_codes(spark, monkeypatch):
    df = spark.createDataFrame([("a",), ("b",), ("b",)], "v string")
    counted, count = [], encoding._vocab_sizes
    monkeypatch.setattr(encoding, "_vocab_sizes", lambda vocabulary: counted.append(1) or count(vocabulary))
    assert sorted(r.v for r in encoding.label_encode(df, ["v"]).collect()) == [0.0, 0.0, 1.0]
    assert not counted
    assert sorted(r.v for r in encoding.label_encode(df, ["v"], on_missing="reserve").collect()) == [0.0, 0.0, 1.0]
    assert counted


def test_rename_exact_in_order(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert naming.rename_exact(df, [("a", "b"), ("b", "c"), ("zz", "q")]).columns == ["c", "c"]
    assert naming.rename_exact(df, {"a": "x"}).columns == ["x", "b"]


def test_rename_fuzzy_cases(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Toit-Ouvrant` int, sales_price int, `sièges_cuir` int")
    out = naming.rename_fuzzy(df, [("toit_ouvrant", "Sunroof"), ("esp", "ESP"), ("sieges_cuir", "Leather_seats")])
    assert out.columns == ["Sunroof", "ESP", "sièges_cuir"]
    with pytest.raises(ValueError):
        naming.rename_fuzzy(spark.createDataFrame([(1, 2)], "ab int, abc int"), [("ab", "x"), ("abc", "x")])


def test_repair_column_names(spark):
    df = spark.createDataFrame([(True, False)], "`cama©ra_de_recul` boolean, abs boolean")
    assert naming.repair_column_names(df, DEFAULT_TERMS).columns == ["Rear_camera", "abs"]


def test_feature_stage_skips_absent_columns(spark):
    cfg = default_config("2025-01-01")
    df = spark.createDataFrame([("a", 1.0), (None, 2.0)], "brand string, price double")
    out = stages.feature_stage(df, cfg)
    assert out.columns == ["brand", "price"] and out.count() == 1


def test_pipeline_on_empty_input(spark, tmp_path):
    from tabprep.plans.preprocess import run_pipeline
    from tabprep.tables import RAW_LISTING_FIELDS
    from pyspark.sql.types import StructType

    cfg = PipelineConfig().with_as_of("2025-01-01")
    empty = spark.createDataFrame([], StructType(RAW_LISTING_FIELDS))
    empty.write.parquet(str(tmp_path / "raw"))
    raw = spark.read.schema(StructType(RAW_LISTING_FIELDS)).parquet(str(tmp_path / "raw"))
    out = run_pipeline(spark, raw, cfg, str(tmp_path / "run"))
    assert out.count() == 0 and len(out.columns) == 36
    assert out.columns[-9:] == list(cfg.categorical_columns)


def test_summary_stats_spread_nan_and_empty(spark):
    df = spark.createDataFrame([(1.0, "2"), (float("nan"), "x"), (3.0, "4")], "p double, m string")
    got = {r.column_name: r for r in profiling.summary_stats(df, ["p", "m"]).collect()}
    assert got["p"].n == 3 and got["p"].min == 1.0 and got["p"].max != got["p"].max
    assert got["m"].n == 2 and got["m"].mean == 3.0
    empty = {r.column_name: r for r in profiling.summary_stats(df.limit(0), ["p"]).collect()}
    assert empty["p"].n == 0 and empty["p"].mean is None


def test_latest_per_key_keeps_whole_rows(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t, "a"), (1, t + dt.timedelta(days=1), "b"), (2, t, None)], "id int, ts timestamp, v string")
    got = {r.id: (r.ts, r.v) for r in cleaning.latest_per_key(df, "id", "ts").collect()}
    assert got == {1: (t + dt.timedelta(days=1), "b"), 2: (t, None)}
    assert cleaning.latest_per_key(df, "id", "ts").columns == ["id", "ts", "v"]


def test_scale_settings_size_partitions_to_the_input():
    from tabprep.session import scale_settings

    big = scale_settings(100 * 2**40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    small = scale_settings(10 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_codes_of_a_small_and_a_larger_vocabulary(spark):
    from tabprep.operators import encoding as E

    df = spark.createDataFrame([("a", str(i)) for i in range(6)] + [("b", "0")], "small string, big string")
    out = E.label_encode(df, ["small", "big"], suffix="_code")
    codes = {(r.small, r.big): (r.small_code, r.big_code) for r in out.collect()}
    assert codes[("a", "1")][0] == 0.0 and codes[("b", "0")][0] == 1.0
    assert codes[("a", "0")][1] == 0.0


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_dates_as_text_timestamp_and_date_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        # Clocks in Paris skip this half hour.
        text = spark.createDataFrame([("31/03/2024 02:30",)], "d string")
        instant = features.parse_timestamp(text, "d")
        assert instant.select(F.unix_timestamp("d")).first()[0] == 1711852200
        day = text.select(F.make_date(F.lit(2024), F.lit(3), F.lit(31)).alias("d"))
        for df in (text, instant, day):
            row = features.date_features(df, "d", as_of="2024-04-02").first()
            assert (row.publication_Year, row.publication_Month, row.publication_Day, row.Days_since_posted) == (2024, 3, 31, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_date_shape_holds_under_the_legacy_parser(spark):
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        df = spark.createDataFrame([("5/1/2024 9:05",), ("05/01/2024 09:05",), ("05/01/2024 09:05:33",)], "d string")
        got = [r.publication_Day for r in features.date_features(df, "d", as_of="2025-01-01").collect()]
        assert got == [None, 5, None]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)


def test_pattern_shape():
    from tabprep.functions.dates import pattern_shape

    assert pattern_shape("dd MMM yyyy") is None and pattern_shape("yyyy'T'HH") is None
    assert pattern_shape("yyyy-MM-dd") is not None
