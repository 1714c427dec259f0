"""Profiles as tables: shape, NULLs, distinct values and numeric statistics.

Per-column metrics are computed in one aggregation over the input and the one
resulting row is unpivoted into a row per column, so a profile costs a single
scan with map-side partial aggregation.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import names_in
from tabprep.functions.columns import as_text, floating_columns, qcol, unpivot_pairs
from tabprep.functions.numeric import is_missing, to_double
from tabprep.operators.cleaning import complete_row


def _rows_of(one_row: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Unpivot a one-row aggregate whose columns are ``<field>__<i>`` into rows."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"`{f}__{i}`").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    out = one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.select("column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NULL cells per column (NaN is not NULL); 0 on an empty input."""
    names = list(df.columns if columns is None else names_in(df.columns, columns))
    one = df.agg(*[F.count_if(qcol(c).isNull()).alias(f"n_null__{i}") for i, c in enumerate(names)])
    return _rows_of(one, names, {"n_null": "bigint"})


def missing_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows, NULL cells and NaN cells per column, in one pass."""
    names = list(df.columns if columns is None else names_in(df.columns, columns))
    floats = set(floating_columns(df))
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(names):
        aggs.append(F.count_if(qcol(c).isNull()).alias(f"n_null__{i}"))
        aggs.append(F.count_if(F.isnan(qcol(c))).alias(f"n_nan__{i}") if c in floats else F.lit(0).alias(f"n_nan__{i}"))
    one = df.agg(*aggs)
    one = one.select("*", *[F.col("__n").alias(f"n_rows__{i}") for i in range(len(names))])
    return _rows_of(one, names, {"n_rows": "bigint", "n_null": "bigint", "n_nan": "bigint"})


def distinct_values(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Every distinct value of every column as text, NULL included, with its row count."""
    names = list(df.columns if columns is None else names_in(df.columns, columns))
    pairs = df.select(F.explode(unpivot_pairs(df, names, lambda n: as_text(df, n))).alias("p"))
    return pairs.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def numeric_stat_aggs(values: dict[str, Column]) -> list[Column]:
    aggs = []
    for i, (name, v) in enumerate(values.items()):
        aggs += [
            F.count(v).alias(f"n__{i}"), F.avg(v).alias(f"mean__{i}"), F.stddev_samp(v).alias(f"stddev__{i}"),
            F.min(v).alias(f"min__{i}"), F.max(v).alias(f"max__{i}"),
        ]
    return aggs


STAT_FIELDS = {"n": "bigint", "mean": "double", "stddev": "double", "min": "double", "max": "double"}


def summary_stats(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of columns converted to double.

    Malformed text converts to NULL and is not counted; a NaN makes the mean,
    deviation and maximum NaN.  An empty input gives n = 0 and NULL statistics.
    """
    names = names_in(df.columns, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {c: to_double(qcol(c), types[c]) for c in names}
    one = df.agg(*numeric_stat_aggs(values))
    return _rows_of(one, names, STAT_FIELDS)


def row_retention(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows before and after dropping incomplete rows, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(complete_row(df, columns)).alias("rows_after"),
    )


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] = ()) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a top-n without a full sort."""
    order = list(order_by)
    return (df.orderBy(*[qcol(c) for c in order]) if order else df).limit(n)


def profile(df: DataFrame, stages: Mapping[str, Column], numeric: Iterable[str]) -> DataFrame:
    """Per (stage, column): rows, NULLs, distinct values and numeric statistics.

    ``stages`` gives, by name, the condition for a row to belong to a stage (a
    row can count in several).  The data is scanned once: cells are counted per
    (column, value), for all stages together, with map-side partial
    aggregation, and every figure comes from these counts.  Numeric columns are
    converted with the strict double rule; the mean is a count-weighted sum and
    the sample deviation a second, exact pass over the distinct numbers, so no
    statistic needs the raw rows again.
    """
    from tabprep.session import materialize

    names = list(df.columns)
    is_num = F.col("column_name").isin(names_in(names, numeric))
    cells = df.select(F.explode(unpivot_pairs(df, names, lambda n: as_text(df, n))).alias("p"),
                      *[member.alias(f"in__{i}") for i, member in enumerate(stages.values())])
    per_value = cells.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        *[F.count_if(f"in__{i}").alias(f"n__{i}") for i in range(len(stages))])
    # Only numbers are needed one by one from here on; other values are added up.
    counts = []
    for i in range(len(stages)):
        n = F.col(f"n__{i}")
        counts += [F.sum(n).alias(f"rows__{i}"), F.count_if(n > 0).alias(f"distinct__{i}"),
                   F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias(f"nulls__{i}")]
    per_number = per_value.groupBy("column_name", F.when(is_num, F.col("value")).alias("number")).agg(*counts)
    by_stage = F.array(*[F.struct(F.lit(stage).alias("stage"), *[F.col(f"{c}__{i}").alias(c) for c in ("rows", "distinct", "nulls")])
                         for i, stage in enumerate(stages)])
    valued = materialize(per_number.select("column_name", to_double(F.col("number")).alias("v"), F.inline(by_stage)).filter("rows > 0"))

    keys = ["stage", "column_name"]
    first = valued.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.sum("distinct").alias("distinct_count"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("rows"))).alias("n"),
        F.sum(F.col("v") * F.col("rows")).alias("total"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).withColumn("mean", F.col("total") / F.col("n"))
    # One row per stage and column.
    means = F.broadcast(first.select(*keys, "mean"))
    away = F.col("v") - F.col("mean")
    spread = valued.join(means, keys).groupBy(*keys).agg(F.sum(F.col("rows") * away * away).alias("m2"))
    n = F.coalesce("n", F.lit(0))
    return first.join(spread, keys).select(
        *keys, "row_count", "null_count", "distinct_count",
        F.when(is_num, n).alias("n"),
        F.when(is_num & (n > 0), F.col("mean")).alias("mean"),
        F.when(is_num & (n > 1), F.sqrt(F.col("m2") / (n - 1))).alias("stddev"),
        F.when(is_num, F.col("min")).alias("min"),
        F.when(is_num, F.col("max")).alias("max"),
    )


def missing_by_group(df: DataFrame, group: str, columns: Iterable[str]) -> DataFrame:
    """Per group and column: the group's rows and its missing (NULL or NaN) cells."""
    names = names_in(df.columns, columns)
    floats = set(floating_columns(df))
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(is_missing(qcol(c), c in floats)).alias(f"m__{i}") for i, c in enumerate(names)]
    per_group = df.groupBy(qcol(group)).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m__{i}").alias("n_missing")) for i, c in enumerate(names)]
    out = per_group.select(qcol(group), "n_rows", F.explode(F.array(*structs)).alias("r"))
    return out.select(qcol(group), "r.column_name", "n_rows", F.col("r.n_missing").cast("bigint").alias("n_missing"))
