"""Projection, sentinel cleaning, incomplete-row removal and de-duplication."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import SENTINEL
from tabprep.functions.columns import floating_columns, qcol, string_columns
from tabprep.functions.numeric import is_missing
from tabprep.functions.sentinel import is_sentinel


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns in the order given; names match exactly, with case."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found (names are case-sensitive): {missing}")
    return df.select(*[qcol(n) for n in names])


def drop_columns(df: DataFrame, names: str | Iterable[str]) -> DataFrame:
    """Drop one name or a list; absent names are ignored, matching is case-sensitive.

    Spark's own ``drop`` resolves names case-insensitively, so the kept columns
    are selected explicitly instead.
    """
    if isinstance(names, str):
        names = [names]
    gone = set(names)
    return df.select(*[qcol(c) for c in df.columns if c not in gone])


def nullify_sentinel(df: DataFrame, sentinel: str = SENTINEL, pattern: str | None = None) -> DataFrame:
    """Set every string cell holding the sentinel to NULL, in one projection."""
    strings = set(string_columns(df))
    return df.select(*[
        F.when(~is_sentinel(qcol(c), sentinel, pattern), qcol(c)).alias(c) if c in strings else qcol(c)
        for c in df.columns
    ])


def complete_row(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True when no listed column (default: all) is NULL or, if floating, NaN."""
    columns = list(df.columns if columns is None else columns)
    floats = set(floating_columns(df))
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(qcol(c), c in floats)
    return cond


def drop_missing_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, in any listed column.

    Empty strings and the text 'NaN' are values, not missing.
    """
    return df.filter(complete_row(df, columns))


def missing_reason(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Comma-joined names of the missing columns of a row, in column order."""
    columns = list(df.columns if columns is None else columns)
    floats = set(floating_columns(df))
    return F.concat_ws(",", *[F.when(is_missing(qcol(c), c in floats), F.lit(c)) for c in columns])


def exact_duplicate_removal(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL = NULL, NaN = NaN).

    The aggregation combines copies map-side first, so many copies of one row
    shrink before the shuffle.
    """
    return df.distinct()


def _extreme_per_key(df: DataFrame, key: str, order_by: str, pick) -> DataFrame:
    rest = [c for c in df.columns if c not in (key, order_by)]
    packed = pick(F.struct(qcol(order_by).alias("__o"), *[qcol(c) for c in rest])).alias("__r")
    out = df.groupBy(qcol(key)).agg(packed)
    return out.select(*[
        qcol(key) if c == key else (F.col("__r.__o").alias(c) if c == order_by else F.col("__r")[c].alias(c))
        for c in df.columns
    ])


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Implemented as ``max(struct(order_by, *rest))`` per key, an aggregate with a
    map-side partial step, so a key holding a large share of the rows never
    lands whole in one task.  Ties on ``order_by`` between differing rows are
    broken by the remaining columns, deterministically.
    """
    return _extreme_per_key(df, key, order_by, F.max)


def earliest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per key: the row with the least ``order_by`` value (see latest_per_key)."""
    return _extreme_per_key(df, key, order_by, F.min)
