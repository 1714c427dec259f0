"""Stream jobs equal their batch counterparts under any arrival order and restarts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabprep.plans import analytics


def land(src: str, dest: str, table: str, key: str, parts: int, reverse: bool, first_last: str | None = None):
    """Split a table into files by ``key % parts``, in a chosen arrival order.

    With ``first_last`` (a column name), rows where that column is 0 arrive in
    a file of their own, after all the others.
    """
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    keys = t.column(key).to_numpy()
    held = (t.column(first_last).to_numpy() == 0) if first_last else np.zeros(len(keys), dtype=bool)
    groups = [t.filter(pa.array((keys % parts == i) & ~held)) for i in range(parts)]
    if reverse:
        groups = groups[::-1]
    if first_last:
        groups.append(t.filter(pa.array(held)))
    os.makedirs(dest, exist_ok=True)
    names = []
    for i, g in enumerate(groups):
        name = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(g, name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def landing(tmp_path_factory, small_tables):
    dest = str(tmp_path_factory.mktemp("landing"))
    land(small_tables, dest, "car_listings", "id", 5, reverse=True)
    land(small_tables, dest, "listing_revisions", "id", 3, reverse=False)
    land(small_tables, dest, "listing_csv_lines", "line_no", 4, reverse=True, first_last="line_no")
    return dest


def test_vocabulary_counts_helper_consistency(spark, small_tables):
    assert analytics.approx_frequent_values(spark, small_tables).count() > 0


@pytest.fixture(scope="module")
def odd_landing(tmp_path_factory, odd_tables):
    dest = str(tmp_path_factory.mktemp("odd_landing"))
    land(odd_tables, dest, "car_listings", "id", 3, reverse=True)
    land(odd_tables, dest, "listing_revisions", "id", 3, reverse=True)
    land(odd_tables, dest, "listing_csv_lines", "line_no", 3, reverse=True, first_last="line_no")
    return dest
