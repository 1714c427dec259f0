"""Analytics jobs against reference SQL, and sketch results against exact answers."""

from __future__ import annotations

import math

import pytest

from tabprep.plans import analytics as A
from tabprep.plans.sqlgen import PREPARED, complete_pred, prepared_select, q
from tests.compare import assert_same_rows

CASES = [
    (A.equipment_prevalence, A.EQUIPMENT_PREVALENCE_SQL),
    (A.equipment_by_brand, A.EQUIPMENT_BY_BRAND_SQL),
    (A.price_stats_by_brand, A.PRICE_STATS_BY_BRAND_SQL),
    (A.listings_per_month, A.LISTINGS_PER_MONTH_SQL),
    (A.weekday_posting_profile, A.WEEKDAY_PROFILE_SQL),
    (A.price_by_equipment_count, A.PRICE_BY_EQUIPMENT_COUNT_SQL),
    (A.top_brands_per_city, A.TOP_BRANDS_PER_CITY_SQL),
    (A.approx_frequent_values, A.EXACT_FREQUENT_VALUES_SQL),
    (A.vocabulary_drift, A.VOCABULARY_DRIFT_SQL),
    (A.unknown_equipment_terms, A.UNKNOWN_EQUIPMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_matches_reference_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)


def test_approx_distinct_within_five_percent(spark, tables, duck):
    got = {r["column_name"]: r for r in A.approx_distinct_per_column(spark, tables).collect()}
    assert sorted(got) == sorted(PREPARED)
    for c in PREPARED:
        exact, nulls = duck.execute(
            f"SELECT count(DISTINCT {q(c)}), count(*) FILTER (WHERE {q(c)} IS NULL) FROM ({prepared_select()})"
        ).fetchone()
        assert got[c]["exact_nulls"] == nulls
        assert abs(got[c]["approx_distinct"] - exact) <= 0.05 * exact, (c, got[c], exact)


def test_price_quantiles_within_rank_bound(spark, tables, duck):
    prices = [r[0] for r in duck.execute(
        f"SELECT price FROM ({prepared_select()}) WHERE {complete_pred()} ORDER BY price").fetchall()]
    n = len(prices)
    for row in A.approx_price_quantiles(spark, tables).collect():
        exact_rank = math.ceil(row["p"] * n)
        lo, hi = prices[max(0, exact_rank - 1 - int(0.005 * n))], prices[min(n - 1, exact_rank - 1 + int(0.005 * n))]
        assert lo <= row["price"] <= hi, (row, lo, hi)


def test_median_by_brand_within_rank_bound(spark, tables, duck):
    rows = duck.execute(f"SELECT brand, list(price ORDER BY price) FROM ({prepared_select()}) "
                        f"WHERE {complete_pred()} GROUP BY brand").fetchall()
    exact = dict(rows)
    got = A.approx_median_price_by_brand(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        prices = exact[r["brand"]]
        n = len(prices)
        assert r["n_rows"] == n
        k = math.ceil(0.5 * n)
        slack = int(0.01 * n) + 1
        assert prices[max(0, k - 1 - slack)] <= r["median_price"] <= prices[min(n - 1, k - 1 + slack)]
