"""One spelling for each category, and values for missing cells from similar rows.

Both are learned from one table and applied to another, or to the same, so that
test rows can be repaired without teaching anything.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabprep.config import names_in
from tabprep.functions.columns import floating_columns, qcol
from tabprep.operators.encoding import category_counts

# Blanks that do not tell values apart at their ends: space, no-break space, narrow no-break space.
OUTER_BLANKS = " \u00a0\u202f"


def _spelling(value: Column) -> Column:
    return F.btrim(value, F.lit(OUTER_BLANKS))


def folded(value: Column) -> Column:
    """The value without outer blanks and in lower case, which is alike for all spellings of a category."""
    return F.lower(_spelling(value))


def fit_spellings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``column_name``, ``folded`` and ``category``: the most frequent spelling of the values that fold alike."""
    return common_spellings(category_counts(df, columns))


def common_spellings(counts: DataFrame) -> DataFrame:
    """``fit_spellings`` from the rows of each value; of equally frequent spellings the first in binary order counts."""
    counts = counts.filter("value is not null")
    spelled = counts.groupBy("column_name", _spelling(F.col("value")).alias("spelling")).agg(F.sum("n_rows").alias("n"))
    best = F.min(F.struct(-F.col("n"), "spelling"))["spelling"]
    return spelled.groupBy("column_name", F.lower("spelling").alias("folded")).agg(best.alias("category"))


def merge_spellings(df: DataFrame, columns: Iterable[str], spellings: DataFrame) -> DataFrame:
    """``df`` with each listed column's values replaced by their category; values that fold like none stay."""
    out, merged = df, {}
    for i, name in enumerate(names_in(df.columns, columns)):
        known = spellings.filter(F.col("column_name") == name).select(F.col("folded").alias(f"__f{i}"), F.col("category").alias(f"__s{i}"))
        out = out.join(known, folded(qcol(name)) == F.col(f"__f{i}"), "left")
        merged[name] = F.coalesce(F.col(f"__s{i}"), qcol(name)).alias(name)
    return out.select(*[merged.get(c, qcol(c)) for c in df.columns])


@dataclass(frozen=True)
class Fills:
    """Values for missing cells: by all of ``keys``, by the first of them, and from all rows."""

    keys: tuple[str, str]
    columns: tuple[str, ...]
    by_both: DataFrame
    by_first: DataFrame
    overall: Row


def _present(df: DataFrame, name: str) -> Column:
    if name not in floating_columns(df):
        return qcol(name)
    return F.when(~F.isnan(qcol(name)) & (F.abs(qcol(name)) != float("inf")), qcol(name))


def fit_fills(df: DataFrame, categories: Iterable[str], numbers: Iterable[str], keys: tuple[str, str] = ("brand", "model")) -> Fills:
    """Learn the most frequent category and the lower median of each column, per group of rows.

    Ties between categories go to the first in binary order.  A group's state is a
    count per distinct value, combined before the shuffle, so its size does not
    grow with repeated values.
    """
    categories = [c for c in names_in(df.columns, categories) if c not in keys]
    numbers = names_in(df.columns, numbers)
    typical = [F.mode(qcol(c), deterministic=True).alias(c) for c in categories]
    typical += [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").cast(df.schema[c].dataType).alias(c) for c in numbers]
    rows = df.select(*keys, *[qcol(c) for c in categories], *[_present(df, c).alias(c) for c in numbers])
    first, second = keys
    paired, named = rows.filter(qcol(first).isNotNull() & qcol(second).isNotNull()), rows.filter(qcol(first).isNotNull())
    return Fills(keys, (*categories, *numbers), paired.groupBy(*keys).agg(*typical), named.groupBy(first).agg(*typical),
                 rows.agg(*typical).first())


def fill_missing(df: DataFrame, fills: Fills, count: str | None = None) -> DataFrame:
    """``df`` with its missing cells filled from the narrowest group that has a value.

    NULL cells are missing, and so are numbers that are not finite.  A NULL key
    matches no group.  ``count`` names a column for the number of filled cells.
    """
    first, second = fills.keys
    packed = F.struct(*[qcol(c) for c in fills.columns])
    both = fills.by_both.select(qcol(first).alias("__k1"), qcol(second).alias("__k2"), packed.alias("__both"))
    one = fills.by_first.select(qcol(first).alias("__k"), packed.alias("__first"))
    joined = (df.join(both, (qcol(first) == F.col("__k1")) & (qcol(second) == F.col("__k2")), "left")
              .join(one, qcol(first) == F.col("__k"), "left"))
    filled, changed = {}, F.lit(0)
    for name in fills.columns:
        present = _present(df, name)
        value = F.coalesce(F.col("__both")[name], F.col("__first")[name], F.lit(fills.overall[name]).cast(df.schema[name].dataType))
        filled[name] = F.coalesce(present, value).alias(name)
        changed = changed + (present.isNull() & value.isNotNull()).cast("int")
    return joined.select(*[filled.get(c, qcol(c)) for c in df.columns], *([changed.alias(count)] if count else []))
