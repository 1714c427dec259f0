"""Properties that hold for any input: idempotence, dense codes, partition independence."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabprep.operators import cleaning, encoding

SENTINEL_BITS = st.sampled_from(['\\"nan\\"', '\\"NaN\\"', "NaN", '"nan"', "\\", '"', "x", " ", "é"])
CELLS = st.one_of(st.none(), st.lists(SENTINEL_BITS, max_size=4).map("".join))
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(CELLS, min_size=1, max_size=12))
def test_sentinel_cleaning_is_idempotent(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    once = [r.s for r in cleaning.nullify_sentinel(df).collect()]
    twice = [r.s for r in cleaning.nullify_sentinel(cleaning.nullify_sentinel(df)).collect()]
    assert once == twice
    assert once == [None if c is None or '\\"nan\\"' in c.lower() else c for c in cells]


@SLOW
@given(st.lists(st.sampled_from(["a", "b", "B", " b", "é", "Z", "10", "9"]), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=7))
def test_codes_are_dense_ranked_and_partition_free(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(parts)
    codes = {r.v: r.v_code for r in encoding.label_encode(df, ["v"], suffix="_code").collect()}
    counts = Counter(values)
    expected = sorted(counts, key=lambda v: (-counts[v], v.encode("utf-8")))
    assert codes == {v: float(i) for i, v in enumerate(expected)}


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.sampled_from(["a", "b", "B", "é", "10", "9", None])),
                min_size=1, max_size=40),
       st.integers(min_value=1, max_value=6))
def test_codes_follow_frequency_then_value(spark, pairs, parts):
    from tabprep.operators.encoding import rank_codes

    rows = [(c, v) for c, v in pairs]
    df = spark.createDataFrame(rows, "column_name string, value string")
    counts = df.groupBy("column_name", "value").count().withColumnRenamed("count", "n_rows").repartition(parts)
    codes = {(r.column_name, r.value): r.code for r in rank_codes(counts).collect()}
    ranked = sorted(set(rows), key=lambda p: (p[0], -rows.count(p), p[1] is not None, p[1] or ""))
    assert codes == {p: float(sum(q[0] == p[0] for q in ranked[:i])) for i, p in enumerate(ranked)}
