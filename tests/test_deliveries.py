"""Combined deliveries, vocabulary versions and prices estimated for new listings."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tabprep.operators.encoding import compare_vocabularies
from tabprep.plans import exports as E
from tabprep.plans import listing_jobs as J
from tabprep.plans import model as M
from tests.compare import assert_same_rows, normalized_rows


@pytest.fixture(params=["tables", "odd_tables"])
def data(request):
    con = request.getfixturevalue("duck" if request.param == "tables" else "odd_duck")
    return request.getfixturevalue(request.param), con


def test_combined_deliveries_match_reference_sql(spark, data, tmp_path):
    path = str(tmp_path / "all")
    assert_same_rows(E.combine_deliveries(spark, data[0], path), data[1], E.COMBINED_DELIVERIES_SQL)
    assert spark.read.parquet(f"{path}_lost_cells").columns == ["column_name", "value", "n_rows"]


def test_typed_cells_and_what_typing_loses(spark):
    # Made-up cells, each with the whole number expected for it.
    cells = [(" 4 ", 4), ("+5", 5), ("-5", -5), ("4.0", None), ("3000000000", None), ("", None), (None, None), ("x", None), ("x", None), ("٤", None)]
    df = spark.createDataFrame([(t, "NaN") for t, _ in cells], "door_count string, price string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("fiscal_power", "year")])
    assert [r[0] for r in df.select(E.typed_cell("door_count")).collect()] == [n for _, n in cells]
    lost = {(r.column_name, r.value): r.n_rows for r in E.cells_lost_by_typing(df).collect()}
    assert lost == {("door_count", v): n for v, n in (("4.0", 1), ("3000000000", 1), ("x", 2), ("٤", 1))}


def test_vocabulary_changes_match_reference_sql(spark, data):
    assert_same_rows(J.vocabulary_versioning(spark, data[0]), data[1], J.VOCABULARY_CHANGES_SQL)


def test_versions_stay_as_saved(spark, small_tables, odd_tables, tmp_path):
    store = str(tmp_path / "store")
    first = normalized_rows(J.vocabulary_versioning(spark, small_tables, store).collect())
    # Other input: both versions are there already and are read, not fitted.
    assert normalized_rows(J.vocabulary_versioning(spark, odd_tables, store).collect()) == first
    old, new = (spark.read.parquet(J.vocabulary_version(store, v)) for v in ("before-2025-01-01", "all"))
    back = {(r.column_name, r.value): r.change for r in compare_vocabularies(new, old).collect()}
    assert {k for k, change in back.items() if change == "removed"} == {
        (r.column_name, r.value) for r in compare_vocabularies(old, new).filter("change = 'added'").collect()} != set()


def test_estimated_prices(spark, tables, tmp_path):
    out = M.score_new_listings(spark, tables, str(tmp_path)).collect()
    scanned = E.csv_scan(spark, tables)
    assert len(out) == scanned.count() == len({(r.batch_id, r.line_no) for r in out})
    assert all(r.predicted_price > 0 and math.isfinite(r.predicted_price) for r in out)
    usual = statistics.median(r.price for r in J.featured(spark, tables).select("price").collect())
    priced = [r for r in out if r.price is not None and 0 < r.price < math.inf]

    def error(guess):
        return statistics.median(abs(math.log(guess(r)) - math.log(r.price)) for r in priced)

    assert error(lambda r: r.predicted_price) <= 0.75 * error(lambda r: usual)
    # The saved estimator alone gives the same prices, and the asked price has no part in them.
    rows = E.typed_rows(scanned, "batch_id", "line_no").withColumn("price", F.lit(1.0))
    again = M.estimate_prices(rows, J.config_for(spark, tables), str(tmp_path / "estimator"), ["batch_id", "line_no"])
    assert normalized_rows(again.collect()) == normalized_rows((r.batch_id, r.line_no, r.predicted_price) for r in out)
