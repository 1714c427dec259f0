"""The three preprocessing stages as lazy ``DataFrame -> DataFrame`` functions.

Each stage is one or two projections and a filter, so the prepare and feature
stages add no shuffle; the encode stage adds one vocabulary aggregation and
broadcast joins.  ``carry`` names pass-through columns (ids, batch ids, times)
that are kept in front, untouched, and ignored by every rule.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import PipelineConfig, names_in
from tabprep.functions.columns import qcol, string_columns
from tabprep.functions.mileage import mileage_km
from tabprep.functions.sentinel import is_sentinel
from tabprep.operators.casting import cast_to_double, flags_to_int
from tabprep.operators.cleaning import complete_row, missing_reason
from tabprep.operators.encoding import label_encode
from tabprep.operators.features import date_feature_exprs, keyword_flag_exprs, wall_clock


def _split(df: DataFrame, carry: Iterable[str]) -> tuple[list[str], list[str]]:
    carried = [c for c in carry if c in df.columns]
    data = [c for c in df.columns if c not in set(carried)]
    return carried, data


def prepare_stage(df: DataFrame, config: PipelineConfig, carry: Iterable[str] = (), complete_only: bool = False) -> DataFrame:
    """Sentinel cells become NULL, then the configured columns are dropped.

    Absent configured columns are skipped.  No row is removed, unless
    ``complete_only`` leaves out the rows that ``feature_stage`` drops as incomplete.
    """
    carried, data = _split(df, carry)
    strings = set(string_columns(df))
    drop = set(config.drop_columns)
    data = [c for c in data if c not in drop]

    def is_present(name: str) -> Column:
        return ~is_sentinel(qcol(name), config.sentinel, config.missing_pattern)

    if complete_only:
        # NULLs are looked for first, as that costs less.  Texts of the rows left need no second test.
        df = df.filter(complete_row(df, data))
        for name in [c for c in data if c in strings]:
            df = df.filter(is_present(name))

    def cleaned(name: str) -> Column:
        if name not in strings:
            return qcol(name)
        present = qcol(name) if complete_only else F.when(is_present(name), qcol(name))
        return (mileage_km(present) if config.mileage_in_km and name == "mileage" else present).alias(name)

    return df.select(*[qcol(c) for c in carried], *[cleaned(c) for c in data])


def keep_complete(df: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """The feature stage's row filter: no NULL in any data column, no NaN."""
    _, data = _split(df, carry)
    return df.filter(complete_row(df, data))


def feature_stage(df: DataFrame, config: PipelineConfig, carry: Iterable[str] = (), as_of: Column | None = None,
                  keep_incomplete: bool = False) -> DataFrame:
    """Drop incomplete rows (unless ``keep_incomplete``), derive date features and keyword flags.

    The date column is replaced by six features and the keyword text by one
    boolean per configured term, named by the term's English flag name.  Each
    step is skipped when its source column is absent.  Malformed dates give
    NULL features and keep the row.  Ages count up to the configured run date,
    or to the row's own day in the date column ``as_of``.
    """
    carried, data = _split(df, carry)
    kept = df if keep_incomplete else df.filter(complete_row(df, data))
    date_col, text_col = config.date_column, config.equipment_column
    base = [c for c in carried] + [c for c in data if c not in (date_col, text_col)]
    extra = []
    if date_col in df.columns:
        extra += date_feature_exprs(wall_clock(df, date_col, config.date_format), config.weekend_days,
                                    config.as_of if as_of is None else as_of)
    if text_col in df.columns:
        flags = [t.flag for t in config.terms]
        clash = set(flags) & set(base)
        if clash or len(set(flags)) != len(flags):
            raise ValueError(f"flag names collide: {sorted(clash) or flags}")
        extra += keyword_flag_exprs(qcol(text_col), config.terms, lambda t: t.flag)
    return kept.select(*[qcol(c) for c in base], *extra)


def encode_stage(
    df: DataFrame,
    config: PipelineConfig,
    vocabulary: DataFrame | None = None,
    carry: Iterable[str] = (),
    on_missing: str = "error",
) -> DataFrame:
    """Flags to 0/1, numeric columns to double, categories to rank codes.

    Codes replace the categorical columns and move to the end in configured
    order.  A fitted ``vocabulary`` may be passed in; otherwise it is fitted on
    ``df`` and checkpointed once.  ``on_missing`` says what becomes of NULL and
    unseen categories (see ``label_encode``).
    """
    out = flags_to_int(df, config.boolean_columns)
    out = cast_to_double(out, config.numeric_columns)
    cats = names_in(out.columns, config.categorical_columns)
    out = label_encode(out, cats, vocabulary, on_missing=on_missing)
    carried = [c for c in carry if c in out.columns]
    if carried:
        out = out.select(*[qcol(c) for c in carried], *[qcol(c) for c in out.columns if c not in carried])
    return out


def quarantine_reason(df: DataFrame, carry: Iterable[str] = ()) -> Column:
    """Comma-joined names of the missing data columns, '' for a complete row."""
    _, data = _split(df, carry)
    return missing_reason(df, data)
