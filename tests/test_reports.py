"""Report jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tabprep.plans import reports as R
from tests.compare import assert_same_rows

CASES = [
    (R.table_shape, R.PREPARED_SHAPE_SQL),
    (R.null_counts, R.PREPARED_NULL_COUNTS_SQL),
    (R.row_retention, R.RETAINED_ROWS_SQL),
    (R.summary_stats, R.SUMMARY_STATS_SQL),
    (R.preview, R.FIRST_LISTINGS_SQL),
    (R.sentinel_audit, R.SENTINEL_AUDIT_SQL),
    (R.date_parse_failures, R.DATE_PARSE_FAILURES_SQL),
    (R.cast_failure_report, R.CAST_FAILURES_SQL),
    (R.missing_by_batch, R.MISSING_BY_BATCH_SQL),
    (R.quarantine_incomplete_rows, R.QUARANTINED_ROWS_SQL),
    (R.batch_quality_report, R.BATCH_QUALITY_SQL),
    (R.duplicate_listing_report, R.DUPLICATE_LISTINGS_SQL),
    (R.exact_duplicate_removal, R.DISTINCT_LISTINGS_SQL),
    (R.config_validation, R.CONFIG_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    if job is R.preview:
        pytest.skip("ties on (id, scraped_at) may come in either order")
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)


def test_listing_profile_matches_reference_sql(spark, tables, duck):
    assert_same_rows(R.listing_profile(spark, tables), duck, R.LISTING_PROFILE_SQL)


def test_listing_profile_on_odd_rows(spark, odd_tables, odd_duck):
    assert_same_rows(R.listing_profile(spark, odd_tables), odd_duck, R.LISTING_PROFILE_SQL)


def test_profile_keeps_only_numbers_one_by_one(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tabprep import session
    from tabprep.operators.profiling import profile

    # Made up for the test: NULLs, an empty text, texts that are no numbers, and a row that comes twice.
    rows = spark.createDataFrame([("a", "1"), ("a", "1"), ("", "1.0"), (None, "4"), ("b", None), ("c", "much"), ("d", "NaN")],
                                 "name string, size string")
    kept, materialize = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    stages = {"all": F.lit(True), "few": F.col("name").isin("a", "b"), "none": F.lit(False)}
    got = {(r.stage, r.column_name): tuple(map(str, r[2:])) for r in profile(rows, stages, ["size"]).collect()}
    assert got == {
        ("all", "name"): ("7", "1", "6", "None", "None", "None", "None", "None"),
        ("all", "size"): ("7", "1", "6", "5", "nan", "nan", "1.0", "nan"),
        ("few", "name"): ("3", "0", "2", "None", "None", "None", "None", "None"),
        ("few", "size"): ("3", "1", "2", "2", "1.0", "0.0", "1.0", "1.0")}
    assert kept[0].filter("column_name = 'name'").count() == 2
    assert profile(rows.limit(0), stages, ["size"]).count() == 0


def _price_as_number(rows):
    out = []
    for column_name, value, n in rows:
        if column_name == "price" and value is not None:
            value = float(value)
        out.append((column_name, value, n))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_values_with_numeric_prices(spark, tables, folder):
    from tests.conftest import duck_for
    from tests.compare import normalized_rows

    d = tables.replace("sf0.01", folder)
    got = [tuple(r) for r in R.distinct_values(spark, d).collect()]
    expected = duck_for(d).execute(R.PREPARED_DISTINCT_VALUES_SQL).fetchall()
    assert normalized_rows(_price_as_number(got)) == normalized_rows(_price_as_number(expected))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_listing_per_id(spark, tables, folder):
    d = tables.replace("sf0.01", folder)
    rows = spark.read.parquet(f"{d}/car_listings.parquet").collect()
    latest = {}
    for r in rows:
        latest[r.id] = max(latest.get(r.id, r.scraped_at), r.scraped_at)
    candidates = {tuple(r) for r in rows if r.scraped_at == latest[r.id]}
    out = R.latest_listing_per_id(spark, d)
    assert out.columns == spark.read.parquet(f"{d}/car_listings.parquet").columns
    got = out.collect()
    assert len(got) == len(latest) == len({r.id for r in got})
    from tests.compare import norm
    cand = {tuple(norm(v) for v in c) for c in candidates}
    assert all(tuple(norm(v) for v in r) in cand for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_and_first_rows_match_reference_sql(spark, tables, folder):
    from tabprep.operators.cleaning import earliest_per_key
    from tests.conftest import duck_for

    d = tables.replace("sf0.01", folder)
    con = duck_for(d)
    assert_same_rows(R.latest_listing_per_id(spark, d), con, R.LATEST_LISTINGS_SQL)
    first = earliest_per_key(spark.read.parquet(f"{d}/car_listings.parquet"), "id", "scraped_at")
    assert_same_rows(first, con, R.FIRST_SCRAPES_SQL)
