"""Merged spellings, filled cells, training and test tables, effects of equipment and times to sale."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.config import default_config
from tabprep.operators.filling import fit_spellings, merge_spellings
from tabprep.plans import datasets as D
from tabprep.plans import history as H
from tabprep.plans.model import price_model_backtest
from tabprep.plans.preprocess import OutputPaths, run_pipeline
from tabprep.plans.sqlgen import featured_select
from tabprep.tables import raw_listings
from tests.compare import assert_same_rows, normalized_rows


@pytest.fixture(params=["tables", "odd_tables"])
def data(request):
    con = request.getfixturevalue("duck" if request.param == "tables" else "odd_duck")
    return request.getfixturevalue(request.param), con


@pytest.mark.parametrize("job, sql", [
    (D.merge_category_variants, D.CATEGORY_VARIANTS_SQL), (D.fill_missing_cells, D.FILLED_LISTINGS_SQL), (H.sale_time_curve, H.SALE_TIMES_SQL)])
def test_jobs_match_reference_sql(spark, data, job, sql):
    assert_same_rows(job(spark, data[0]), data[1], sql)


def test_whole_job_repairs_on_request(spark, small_tables, tmp_path):
    raw = raw_listings(spark, small_tables)
    plain = default_config("2026-01-01")
    repaired = replace(plain, merge_categories=True, fill_missing=True, mileage_in_km=True)
    for name, config in {"plain": plain, "repaired": repaired}.items():
        run_pipeline(spark, raw, config, OutputPaths.below(f"{tmp_path}/{name}"))
    features = {name: spark.read.parquet(f"{tmp_path}/{name}/featured") for name in ("plain", "repaired")}
    assert features["repaired"].count() > features["plain"].count()
    spellings = features["repaired"].select("condition").distinct()
    assert spellings.count() == spellings.select(F.lower(F.trim("condition"))).distinct().count()
    again = merge_spellings(features["repaired"], ["condition"], fit_spellings(features["repaired"], ["condition"]))
    assert again.exceptAll(features["repaired"]).count() == 0


def test_latest_scrapes_shuffle_whole_rows_once(spark):
    rows = [(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (2, 1, "a"), (2, 2, "b"), (2, 2, "c"), (3, 1, "d"), (3, 1, "e"), (3, 2, "f")]
    scraped = spark.createDataFrame(rows, "id long, scraped_at int, v string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = D.latest_scrapes(scraped, scraped)
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, latest.collect())) == [(1, "new"), (3, "f")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the rows; two for the tied scrapes, which are ids and times alone.
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_filling_cells_does_not_shuffle_the_rows(spark, small_tables):
    plan = D.fill_missing_cells(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan, plan


def test_blanks_and_ties_of_spellings(spark):
    values = ["\u00a0Bon", "bon ", "\u202fBON\u00a0", "", " ", None, "b on"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = merge_spellings(df, ["c"], fit_spellings(df, ["c"])).collect()
    assert sorted(str(r.c) for r in got) == ["", "", "BON", "BON", "BON", "None", "b on"]


def test_regression_matches_dummy_variables(spark):
    rng = np.random.default_rng(5)
    group = rng.integers(0, 12, 400)
    x = rng.normal(size=(400, 3)) + group[:, None]
    y = x @ [0.5, -2.0, 0.0] + group * 3 + rng.normal(size=400) * 0.1
    df = spark.createDataFrame([(int(g), *map(float, r), float(t)) for g, r, t in zip(group, x, y)], "g int, a double, b double, c double, y double")
    found, errors, _ = D.within_group_regression(df, ["g"], ["a", "b", "c"], "y")
    full = np.hstack([x, np.eye(12)[group]])
    want, left, *_ = np.linalg.lstsq(full, y, rcond=None)
    assert found == pytest.approx(want[:3])
    assert errors == pytest.approx(np.sqrt(left[0] / (400 - 15) * np.diag(np.linalg.inv(full.T @ full))[:3]))
    same = df.withColumn("c", F.col("a") * 2)
    assert D.within_group_regression(same, ["g"], ["a", "b", "c"], "y")[0] is None
    assert D.within_group_regression(df.limit(0), ["g"], ["a", "b", "c"], "y")[0] is None


def test_effects_of_equipment(spark, data):
    rows = D.equipment_price_effects(spark, data[0]).collect()
    assert len(rows) == 18 and [r.term for r in rows[-2:]] == ["year", "km_10000"]
    for r in rows:
        assert (r.n_with is None) == (r.term in ("year", "km_10000"))
        assert r.coefficient is None or r.price_effect == pytest.approx(np.exp(r.coefficient) - 1)


def test_test_rows_teach_nothing(spark, small_tables, tmp_path):
    before = D.train_test_dataset(spark, small_tables)
    tests = before.filter("split = 'test'").select("id")
    assert before.count() == before.select("id").distinct().count() and tests.count() > 0
    assert not before.filter("brand is null or condition is null or seller_city is null").count()
    listings = spark.read.parquet(f"{small_tables}/car_listings.parquet")
    changed = listings.join(tests.withColumn("t", F.lit(True)), "id", "left")
    for name, value in {"condition": F.lit("made up for the test"), "price": F.col("price") * 7, "year": F.lit(1901)}.items():
        changed = changed.withColumn(name, F.when(F.col("t") & F.col(name).isNotNull(), value).otherwise(F.col(name)).cast(listings.schema[name].dataType))
    changed.select(*listings.columns).write.parquet(f"{tmp_path}/car_listings.parquet")
    for name in ("column_roles", "equipment_terms"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    after = D.train_test_dataset(spark, str(tmp_path))
    train = [normalized_rows(d.filter("split = 'train'").collect()) for d in (before, after)]
    assert train[0] == train[1] and normalized_rows(before.collect()) != normalized_rows(after.collect())


def test_backtest_beats_the_median_price(spark, tables, duck):
    rows = price_model_backtest(spark, tables).collect()
    known = f"SELECT * FROM ({featured_select(carry=('id', 'scraped_at'))}) WHERE price > 0 AND isfinite(price)"
    for r in rows:
        past, new = (f"scraped_at < TIMESTAMPTZ '{r.quarter_start} 00:00:00+00'", f"date_trunc('quarter', timezone('UTC', scraped_at)) = '{r.quarter_start}'")
        want = duck.execute(
            f"WITH k AS ({known}), p AS (SELECT * FROM k WHERE {past}), n AS (SELECT * FROM k WHERE {new} AND id NOT IN (SELECT id FROM p)) "
            "SELECT (SELECT count(*) FROM p), count(*), median(abs(ln((SELECT median(price) FROM p)) - ln(price))) FROM n").fetchone()
        assert (r.n_train, r.n_scored) == want[:2] and r.baseline_error == pytest.approx(want[2])
    assert rows and sum(r.n_scored * r.model_error for r in rows) <= 0.75 * sum(r.n_scored * r.baseline_error for r in rows)
