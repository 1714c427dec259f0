"""Price outliers against a brute-force computation; feature correlations against SQL."""

from __future__ import annotations

import math
from collections import defaultdict

from tabprep.plans import model as M
from tabprep.plans import reports as R
from tabprep.plans.sqlgen import complete_pred, prepared_select
from tests.compare import assert_same_rows, normalized_rows


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def test_price_outliers_match_brute_force(spark, tables, duck):
    rows = duck.execute(f"SELECT id, brand, model, year, price FROM ({prepared_select(('id',))}) "
                        f"WHERE {complete_pred()}").fetchall()
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1], r[2], r[3])].append(r)
    expected = []
    for key, members in groups.items():
        if len(members) < R.MIN_PEERS:
            continue
        med = lower_median([m[4] for m in members])
        mad = lower_median([abs(m[4] - med) for m in members])
        for m in members:
            z = abs(m[4] - med) / (1.4826 * mad) if mad > 0 else None
            if (z is not None and z > R.OUTLIER_Z) or (z is None and m[4] != med):
                expected.append((*m, len(members), med, mad, z))
    got = R.price_outlier_report(spark, tables).collect()
    assert normalized_rows(got) == normalized_rows(expected)


def test_price_feature_correlation_matches_sql(spark, tables, duck):
    assert_same_rows(M.price_feature_correlation(spark, tables), duck, M.PRICE_FEATURE_CORRELATION_SQL, digits=7)
