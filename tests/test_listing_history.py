"""Listing states over time: reference SQL, the current state, and listings larger than one part."""

from __future__ import annotations

import datetime as dt

import pytest

from tabprep.operators import listing_history as L
from tabprep.plans import history as H
from tabprep.session import Scratch
from tabprep.tables import LISTINGS_SCHEMA, REVISIONS_SCHEMA
from tests.compare import assert_same_rows, normalized_rows

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def scrape(spark_id, hours, price=1000.0, mileage="10", condition="Bon", equipment="ABS", title="car"):
    row = dict.fromkeys(LISTINGS_SCHEMA.fieldNames())
    row |= {"id": spark_id, "title": title, "price": price, "mileage": mileage, "condition": condition,
            "equipment": equipment, "scraped_at": DAY + dt.timedelta(hours=hours)}
    return tuple(row.values())


def revision(spark_id, hours, change, price=None, mileage=None, condition=None, equipment=None):
    return (spark_id, DAY + dt.timedelta(hours=hours), change, price, mileage, condition, equipment)


def history(spark, scrapes, revisions, parts=None):
    out = L.listing_history(spark.createDataFrame(scrapes, LISTINGS_SCHEMA),
                            spark.createDataFrame(revisions, REVISIONS_SCHEMA), Scratch(spark, "test-history"), parts)
    hour = lambda t: t and (t.replace(tzinfo=dt.timezone.utc) - DAY).total_seconds() / 3600  # noqa
    return sorted((r.id, hour(r.valid_from), hour(r.valid_to), r.status, r.price, r.mileage) for r in out.collect())


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_history_matches_reference_sql(spark, request, folder):
    con = request.getfixturevalue("duck" if folder == "tables" else "odd_duck")
    assert_same_rows(H.listing_history(spark, request.getfixturevalue(folder)), con, H.LISTING_HISTORY_SQL)


def test_last_state_is_the_current_one(spark, tables):
    last = H.listing_history(spark, tables).filter("valid_to IS NULL").select(
        "id", "status", "price", "mileage", "condition", "equipment")
    current = H.upsert_current_listings(spark, tables).select(*last.columns).join(last.select("id"), "id", "left_semi")
    assert normalized_rows(last.collect()) == normalized_rows(current.collect())


def test_order_of_events_and_unchanged_states(spark):
    scrapes = [scrape(1, 0), scrape(1, 0), scrape(1, 5), scrape(1, 9, price=None), scrape(2, 0), scrape(2, 0, title="other")]
    revisions = [revision(1, -1, "sold"), revision(1, 2, "price", 900.0), revision(1, 2, "price", 800.0),
                 revision(1, 3, "price", float("nan")), revision(1, 5, "sold"), revision(1, 7, "sold"),
                 revision(1, 8, "edit", mileage="11"), revision(3, 1, "sold")]
    assert history(spark, scrapes, revisions) == [
        (1, 0.0, 2.0, "active", 1000.0, "10"), (1, 2.0, 5.0, "active", 900.0, "10"),
        (1, 5.0, 7.0, "active", 1000.0, "10"), (1, 7.0, 8.0, "sold", 1000.0, "10"),
        (1, 8.0, 9.0, "sold", 1000.0, "11"), (1, 9.0, None, "active", None, "10")]


def test_one_listing_over_many_parts(spark):
    """One listing holds most events; its states stay put through whole parts without a change."""
    n = 400
    scrapes = [scrape(7, 0)] + [scrape(i, i) for i in range(20)]
    changes = {50: 900.0, 51: 800.0, 390: 700.0}
    revisions = [revision(7, h, "price", changes.get(h, float("nan"))) for h in range(1, n)]
    got = [r for r in history(spark, scrapes[:1] + [s for s in scrapes[1:] if s[0] != 7], revisions, parts=16) if r[0] == 7]
    assert got == [(7, 0.0, 50.0, "active", 1000.0, "10"), (7, 50.0, 51.0, "active", 900.0, "10"),
                   (7, 51.0, 390.0, "active", 800.0, "10"), (7, 390.0, None, "active", 700.0, "10")]


def test_no_rows(spark):
    assert history(spark, [], []) == []
