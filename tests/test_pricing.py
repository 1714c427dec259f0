"""Mileage texts, comparable listings and the training set of sold listings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabprep.functions.mileage import mileage_km, mileage_method
from tabprep.operators.nearest_peers import nearest_peers
from tabprep.plans import listing_jobs as J
from tabprep.plans import pricing as P
from tabprep.session import Scratch
from tests.compare import assert_same_rows, normalized_rows


@pytest.fixture(params=["tables", "odd_tables"])
def data(request):
    con = request.getfixturevalue("duck" if request.param == "tables" else "odd_duck")
    return request.getfixturevalue(request.param), con


def test_mileages_match_reference_sql(spark, data):
    assert_same_rows(J.mileage_normalization(spark, data[0]), data[1], J.LISTING_MILEAGES_SQL)


def test_mileage_texts(spark):
    # Made-up texts, each with the kilometres and the rule expected for it.
    cases = [
        (None, None, "missing"), ("", None, "missing"), ("   ", None, "missing"), ('x \\"NaN\\"', None, "missing"),
        ("124500", 124500.0, "number"), (" 1e3 ", 1000.0, "number"), ("-5", -5.0, "number"),
        ("124 500", 124500.0, "cleaned"), ("1 124 500 KM ", 1124500.0, "cleaned"), ("124500km", 124500.0, "cleaned"),
        ("124  500", None, "unreadable"), ("1245 00", None, "unreadable"), ("12 km 5", None, "unreadable"),
        ("100 000 - 109 999", 104999.5, "range"), ("5km-6 km", 5.5, "range"), ("5 - 6 - 7", None, "unreadable"),
        ("124 500\n", None, "unreadable"), ("١٢", None, "unreadable"), ("about 5", None, "unreadable")]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", mileage_km(F.col("t")), mileage_method(F.col("t"))).collect()
    assert [tuple(r) for r in got] == cases


def test_comparables_match_all_pairs(spark, data):
    assert_same_rows(P.comparable_listings(spark, data[0]), data[1], P.COMPARABLE_LISTINGS_SQL)


def brute_peers(rows, count):
    out = []
    for i, make, year, km, _ in rows:
        near = sorted((abs(y - year), abs(k - km), j, p) for j, m, y, k, p in rows if m == make and j != i and p is not None)
        out += [(i, rank + 1, j, y, k, p) for rank, (y, k, j, p) in enumerate(near[:count])]
    return out


@pytest.mark.parametrize("years, distances, unpriced", [(1, 3, 0.0), (2, 40, 0.5), (60, 5, 0.9), (9, 1000, 0.0)])
def test_peers_of_one_large_make(spark, years, distances, unpriced):
    """Ties at the same kilometres, thinly filled years and one make spread over many parts."""
    import random

    rnd = random.Random(years)
    rows = [(i, "m" if i % 50 else "rare", 1990 + rnd.randrange(years), float(rnd.randrange(distances)),
             None if rnd.random() < unpriced else float(i)) for i in rnd.sample(range(5000), 600)]
    df = spark.createDataFrame(rows, "id long, make string, year int, km double, price double")
    got = nearest_peers(df, Scratch(spark, "test-peers"), 5, parts=12)
    assert normalized_rows(got.collect()) == normalized_rows(brute_peers(rows, 5))


def test_sold_prices_match_reference_sql(spark, data):
    assert_same_rows(P.sold_price_training_set(spark, data[0]), data[1], P.SOLD_PRICES_SQL)


def test_nothing_after_the_sale_matters(spark, tables):
    listings, revisions = J.listings(spark, tables), spark.read.parquet(f"{tables}/listing_revisions.parquet")
    all_rows = P.known_at_sale(listings, revisions, Scratch(spark, "test-sale"))
    sales = all_rows.select("id", "sold_at")

    def up_to_sale(df, time):
        known = df.join(sales, "id", "left").filter(F.col("sold_at").isNull() | (F.col(time) <= F.col("sold_at")))
        return known.select(*df.columns)

    fewer = P.known_at_sale(up_to_sale(listings, "scraped_at"), up_to_sale(revisions, "revised_at"), Scratch(spark, "test-sale"))
    assert normalized_rows(fewer.collect()) == normalized_rows(all_rows.collect())
