"""Listing history jobs against reference SQL and brute-force Python folds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tabprep.operators import listing_state
from tabprep.plans import history as H
from tests.compare import assert_same_rows, normalized_rows

CASES = [
    (H.revision_price_history, H.REVISION_PRICE_HISTORY_SQL),
    (H.days_on_market, H.DAYS_ON_MARKET_SQL),
    (H.orphan_revisions, H.ORPHAN_REVISIONS_SQL),
    (H.rescrape_change_counts, H.RESCRAPE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_reference_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)


def _isnan(x):
    return isinstance(x, float) and math.isnan(x)


def brute_current(listings, revisions):
    """Fold revisions in order onto the latest scrape, one listing at a time."""
    base = {}
    for r in set(listings):
        i, t = r[0], r[1]
        if i not in base or t > base[i][1]:
            base[i] = r
    events = defaultdict(list)
    for r in set(revisions):
        events[r[0]].append(r)

    def sort_key(e):
        return (e[1],) + tuple((v is not None, v) for v in e[2:])

    out = []
    for i, (_, t, price, mileage, cond, equip) in base.items():
        st = {"status": "active", "price": price, "mileage": mileage, "condition": cond, "equipment": equip}
        updated = t
        for e in sorted((e for e in events[i] if e[1] > t), key=sort_key):
            _, at, change, p, m, c, q = e
            if change == "price" and p is not None and not _isnan(p):
                st["price"] = p
            elif change == "sold":
                st["status"] = "sold"
            elif change == "relist":
                st["status"] = "active"
                if p is not None:
                    st["price"] = p
                if m is not None:
                    st["mileage"] = m
            elif change == "edit":
                for k, v in (("mileage", m), ("condition", c), ("equipment", q)):
                    if v is not None:
                        st[k] = v
            updated = at
        out.append((i, st["status"], st["price"], st["mileage"], st["condition"], st["equipment"], updated))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_listings_match_brute_force(spark, tables, folder):
    d = tables.replace("sf0.01", folder)
    lst = [tuple(r) for r in spark.read.parquet(f"{d}/car_listings.parquet").select(
        "id", "scraped_at", "price", "mileage", "condition", "equipment").collect()]
    rev = [tuple(r) for r in spark.read.parquet(f"{d}/listing_revisions.parquet").select(
        "id", "revised_at", "change", "price", "mileage", "condition", "equipment").collect()]
    got = H.upsert_current_listings(spark, d)
    # Differing rows tied on the latest scrape time leave the base open; compare the rest.
    tied = {i for i, n in Counter((r[0], r[1]) for r in set(lst)).items() if n > 1}
    latest = {}
    for r in lst:
        latest[r[0]] = max(latest.get(r[0], r[1]), r[1])
    open_ids = {i for (i, t) in tied if latest[i] == t}
    exp = [r for r in brute_current(lst, rev) if r[0] not in open_ids]
    act = [tuple(r) for r in got.collect() if r[0] not in open_ids]
    assert normalized_rows(act) == normalized_rows(exp)
    assert got.select("id").distinct().count() == got.count()


def test_reapplying_revisions_changes_nothing(spark, small_tables, tmp_path):
    root = str(tmp_path / "state")
    first = H.upsert_current_listings(spark, small_tables, root)
    before = normalized_rows(first.collect())
    revs = spark.read.parquet(f"{small_tables}/listing_revisions.parquet")
    again = H.merge_into_current(spark, root, listing_state.revision_events(revs))
    assert normalized_rows(listing_state.current_view(again).collect()) == before


def brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, g in pairs:
        if g in first:
            a, b = find(n), find(first[g])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[g] = n
    comp = {n: find(n) for n in nodes}
    members = defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)
    return [(n, min(members[c]), len(members[c])) for n, c in comp.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repost_clusters_match_union_find(spark, tables, folder):
    d = tables.replace("sf0.01", folder)
    rows = spark.read.parquet(f"{d}/car_listings.parquet").select("id", "creator", "title").collect()
    pairs = [(r.id, (r.creator, r.title.strip(" ").lower())) for r in rows if r.creator is not None]
    expected = brute_components(pairs, {r.id for r in rows})
    assert normalized_rows(H.repost_clusters(spark, d).collect()) == normalized_rows(expected)


def test_consecutive_pairs_split_a_hot_key(spark):
    import datetime as dt

    from tabprep.operators.sequences import consecutive_pairs

    t0 = dt.datetime(2024, 1, 1)
    # One key holds most rows; a few small keys around it.
    rows = [(5, t0 + dt.timedelta(minutes=i), i % 3) for i in range(400)]
    rows += [(k, t0 + dt.timedelta(minutes=i), i) for k in (1, 9) for i in range(3)]
    df = spark.createDataFrame(rows, "id int, ts timestamp, v int")
    spread = consecutive_pairs(df, "id", "ts", partitions=7)
    window = consecutive_pairs(df, "id", "ts")
    got = sorted((r.prev.id, r.prev.ts, r.cur.ts) for r in spread.collect())
    assert got == sorted((r.prev.id, r.prev.ts, r.cur.ts) for r in window.collect())
    expected = []
    for k in (1, 5, 9):
        ts = sorted(r[1] for r in rows if r[0] == k)
        expected += [(k, a, b) for a, b in zip(ts, ts[1:])]
    assert got == sorted(expected)


def test_consecutive_pairs_are_found_without_a_join(spark):
    from tabprep.operators.sequences import consecutive_pairs

    df = spark.createDataFrame([(k, t, "text") for k in range(20) for t in range(3)], "id int, at int, v string")
    pairs = consecutive_pairs(df, "id", "at", partitions=5)
    assert pairs.count() == 40
    # Whole rows are written as pairs; a join would shuffle them again.
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_rescrape_changes_skip_copies_and_tied_scrapes(spark, tmp_path):
    import datetime as dt

    from tabprep.tables import LISTINGS_SCHEMA

    def row(id, day, **cells):
        values = {"id": id, "scraped_at": dt.datetime(2025, 1, day), "batch_id": 1, **cells}
        return tuple(values.get(c) for c in LISTINGS_SCHEMA.fieldNames())

    nan = float("nan")
    rows = [row(1, 1, brand="A", price=nan), row(1, 1, brand="A", price=nan), row(1, 2, price=nan), row(1, 3, brand="B", price=1.0),
            row(2, 1, brand="A"), row(2, 2, brand="A"), row(2, 2, brand="B"), row(3, 1, brand="A"), row(None, 1), row(None, 2)]
    spark.createDataFrame(rows, LISTINGS_SCHEMA).write.parquet(str(tmp_path / "car_listings.parquet"))
    got = {r.column_name: (r.n_pairs, r.n_changed) for r in H.rescrape_change_counts(spark, str(tmp_path)).collect()}
    assert (got["brand"], got["price"], got["model"]) == ((2, 2), (2, 1), (2, 0))


def test_current_state_is_folded_now_and_then(spark, small_tables, tmp_path, monkeypatch):
    root = str(tmp_path / "state")
    first = normalized_rows(H.upsert_current_listings(spark, small_tables, root).collect())
    monkeypatch.setattr(H, "MOST_STATE_FILES", 3)
    revs = spark.read.parquet(f"{small_tables}/listing_revisions.parquet")
    for _ in range(6):
        state = H.merge_into_current(spark, root, listing_state.revision_events(revs))
    assert spark.read.parquet(root).count() < 3 * state.count()
    assert normalized_rows(listing_state.current_view(state).collect()) == first


def test_components_on_chains_and_singletons(spark):
    from tabprep.operators.components import connected_components

    # A long chain through pairwise groups, a star, and isolated nodes.
    chain = [(i, f"c{i}") for i in range(1, 40)] + [(i + 1, f"c{i}") for i in range(1, 40)]
    star = [(100 + i, "star") for i in range(10)]
    members = spark.createDataFrame(chain + star, "node bigint, group string")
    nodes = spark.createDataFrame([(n,) for n in list(range(1, 41)) + list(range(100, 110)) + [500, 7]],
                                  "node bigint")
    got = {r.node: r.component for r in connected_components(members, nodes).collect()}
    assert all(got[n] == 1 for n in range(1, 41))
    assert all(got[n] == 100 for n in range(100, 110))
    assert got[500] == 500


def test_rescrape_changes_match_reference_sql(spark, tables, duck):
    assert_same_rows(H.rescrape_change_counts(spark, tables), duck, H.RESCRAPE_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_listings_match_reference_sql(spark, tables, folder):
    from tests.conftest import duck_for

    d = tables.replace("sf0.01", folder)
    assert_same_rows(H.upsert_current_listings(spark, d), duck_for(d), H.CURRENT_LISTINGS_SQL)


def test_a_long_path_with_its_smallest_nodes_at_opposite_ends(spark):
    order = [0, *range(2, 1000), 1]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    from tabprep.operators.components import linked_components

    assert {(r.node, r.component) for r in linked_components(edges).collect()} == {(n, 0) for n in range(1, 1000)}
