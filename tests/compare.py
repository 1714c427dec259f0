"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v, digits: int = 9):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.{digits}g}"))
    if isinstance(v, (int, Decimal)):
        return ("f", float(f"{float(v):.{digits}g}")) if isinstance(v, Decimal) else ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("s", v)


def normalized_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str, digits: int = 9, check_names: bool = True) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    if check_names:
        assert list(df.columns) == names, (list(df.columns), names)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalized_rows(actual, digits), normalized_rows(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
            f"expected but missing: {missing}\nunexpected: {extra}")
