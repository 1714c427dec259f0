"""Date features and keyword (multi-hot) flags."""

from __future__ import annotations

import datetime as _dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import DATE_FORMAT, WEEKEND_DAYS, EquipmentTerm, resolve_as_of
from tabprep.functions.columns import qcol
from tabprep.functions.dates import parse_date_text, parse_utc_text


def parse_timestamp(df: DataFrame, column: str, fmt: str = DATE_FORMAT, output: str | None = None) -> DataFrame:
    """Parse a text column with a pattern; anything that does not match gives NULL.

    The result is the instant the text names, read as UTC.  It replaces the
    column in place unless ``output`` names a new column.
    """
    kind = df.schema[column].dataType.typeName()
    parsed = parse_utc_text(qcol(column), fmt) if kind == "string" else qcol(column).cast("timestamp")
    if output is None:
        return df.select(*[parsed.alias(c) if c == column else qcol(c) for c in df.columns])
    return df.select(*[qcol(c) for c in df.columns], parsed.alias(output))


def wall_clock(df: DataFrame, column: str, fmt: str | None = None) -> Column:
    """The column as a session-zone reading whose calendar fields are UTC ones.

    Text is parsed with ``fmt``; dates and timestamps are taken as they are.
    """
    c, kind = qcol(column), df.schema[column].dataType.typeName()
    if kind == "string" and fmt is not None:
        return parse_date_text(c, fmt)
    if kind in ("date", "timestamp_ntz"):
        return c.cast("timestamp")
    return F.to_utc_timestamp(c, F.current_timezone())


def calendar_exprs(ts: Column) -> list[Column]:
    """Year, month, day of month and weekday (Sunday = 1) of a reading."""
    return [
        F.year(ts).alias("publication_Year"),
        F.month(ts).alias("publication_Month"),
        F.dayofmonth(ts).alias("publication_Day"),
        F.dayofweek(ts).alias("publication_Weekday"),
    ]


def weekend_expr(ts: Column, weekend_days: Iterable[int] = WEEKEND_DAYS) -> Column:
    """1 when the weekday is a weekend day, 0 when not, NULL for a NULL date."""
    days = [int(d) for d in weekend_days]
    return F.when(ts.isNotNull(), F.dayofweek(ts).isin(days).cast("int")).alias("Is_Weekend")


def days_since_expr(ts: Column, as_of: _dt.date | str | Column | None) -> Column:
    """Whole calendar days from the reading's date to ``as_of`` (negative if later).

    A date column as ``as_of`` gives each row a day of its own.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(resolve_as_of(as_of))
    return F.datediff(day, F.to_date(ts)).alias("Days_since_posted")


def calendar_parts(df: DataFrame, column: str, fmt: str | None = None) -> DataFrame:
    """Append year, month, day and weekday of a timestamp (or date text with ``fmt``)."""
    ts = wall_clock(df, column, fmt)
    return df.select(*[qcol(c) for c in df.columns], *calendar_exprs(ts))


def weekend_flag(df: DataFrame, column: str, weekend_days: Iterable[int] = WEEKEND_DAYS, fmt: str | None = None) -> DataFrame:
    """Append ``Is_Weekend``; Friday and Saturday by default."""
    ts = wall_clock(df, column, fmt)
    return df.select(*[qcol(c) for c in df.columns], weekend_expr(ts, weekend_days))


def days_since(df: DataFrame, column: str, as_of: _dt.date | str | None = None, fmt: str | None = None) -> DataFrame:
    """Append ``Days_since_posted`` at a run date fixed by the caller (default today)."""
    ts = wall_clock(df, column, fmt)
    return df.select(*[qcol(c) for c in df.columns], days_since_expr(ts, as_of))


def date_feature_exprs(ts: Column, weekend_days: Iterable[int], as_of: _dt.date | str | Column | None) -> list[Column]:
    """The six features of a reading, as ``wall_clock`` gives it."""
    return [*calendar_exprs(ts), weekend_expr(ts, weekend_days), days_since_expr(ts, as_of)]


def date_features(
    df: DataFrame,
    column: str = "publication_date",
    fmt: str = DATE_FORMAT,
    weekend_days: Iterable[int] = WEEKEND_DAYS,
    as_of: _dt.date | str | None = None,
    keep_source: bool = True,
) -> DataFrame:
    """Add the six publication date features in one projection.

    A text that does not parse gives NULL in all six.  No-op when the column is
    absent.  ``as_of`` should be fixed once per run; it defaults to today.
    """
    if column not in df.columns:
        return df
    kept = [qcol(c) for c in df.columns if keep_source or c != column]
    return df.select(*kept, *date_feature_exprs(wall_clock(df, column, fmt), weekend_days, resolve_as_of(as_of)))


def keyword_flag_exprs(c: Column, terms: Iterable[EquipmentTerm], name_of=lambda t: t.slug) -> list[Column]:
    """One boolean per keyword: case-insensitive substring test, NULL text false."""
    low = F.lower(c)
    return [F.coalesce(low.contains(F.lower(F.lit(t.keyword))), F.lit(False)).alias(name_of(t)) for t in terms]


def keyword_flags(
    df: DataFrame,
    terms: Iterable[EquipmentTerm],
    column: str = "equipment",
    name_of=lambda t: t.slug,
    keep_source: bool = True,
) -> DataFrame:
    """Multi-hot encode a free-text list: one boolean column per keyword.

    Matching is a literal, case-insensitive, accent-sensitive substring test
    with no word boundaries.  Columns are named by ``name_of(term)`` (the slug
    by default).  No-op when the column is absent; raises when a new name
    collides with an existing column or another flag.
    """
    if column not in df.columns:
        return df
    terms = list(terms)
    names = [name_of(t) for t in terms]
    kept = [c for c in df.columns if keep_source or c != column]
    clash = set(names) & set(kept)
    if clash or len(set(names)) != len(names):
        raise ValueError(f"flag names collide: {sorted(clash) or names}")
    return df.select(*[qcol(c) for c in kept], *keyword_flag_exprs(qcol(column), terms, name_of))
