"""Frequency-ranked category codes (label encoding) with a reusable vocabulary.

The vocabulary is one table ``(column_name, value, n_rows, code)`` for all
encoded columns, fitted in a single aggregation: the columns are unpivoted into
(column_name, value) pairs and counted with a map-side partial aggregate, so a
very frequent value costs no skew.  Codes rank each column's distinct values by
descending count, ties by ascending binary string order, 0.0 for the most
frequent, the order Spark ML's ``StringIndexer`` uses by default.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import names_in
from tabprep.functions.columns import as_text, qcol, unpivot_pairs
from tabprep.operators.ranking import global_ranks


def category_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows per (column_name, value) over the listed columns, values as text."""
    cols = names_in(df.columns, columns)
    pairs = df.select(F.explode(unpivot_pairs(df, cols, lambda n: as_text(df, n))).alias("p"))
    return pairs.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def rank_codes(counts: DataFrame, group: Sequence[str] = ("column_name",)) -> DataFrame:
    """Add the dense 0-based ``code`` of each value within its group (column).

    The ranks come from one range-partitioned sort over all groups, so no task
    holds a whole group, however many distinct values it has.
    """
    keyed = counts.withColumn("__group", F.struct(*group))
    order = [F.desc("n_rows"), F.asc_nulls_first("value")]
    ranked = global_ranks(keyed, "__group", order, name="code").drop("__group")
    return ranked.withColumn("code", F.col("code").cast("double"))


def fit_vocabulary(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The category dictionary of the listed columns in one table."""
    return rank_codes(category_counts(df, columns))


def compare_vocabularies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every value of either vocabulary with both codes, its rows in ``new``, and what changed.

    ``change`` is ``added`` or ``removed`` for a value that one vocabulary lacks,
    ``moved`` when its codes differ, else ``same``.
    """
    keys = ["column_name", "value"]
    both = old.select(*keys, F.col("code").alias("old_code")).join(
        new.select(*keys, F.col("code").alias("new_code"), "n_rows"), keys, "full_outer")
    change = (F.when(F.col("old_code").isNull(), "added").when(F.col("new_code").isNull(), "removed")
              .when(F.col("old_code") != F.col("new_code"), "moved").otherwise("same"))
    return both.select(*keys, "old_code", "new_code", "n_rows", change.alias("change"))


def _vocab_sizes(vocabulary: DataFrame) -> dict[str, int]:
    # One row per encoded column: a handful of numbers on the driver.
    rows = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["column_name"]: int(r["n"]) for r in rows}


def label_encode(
    df: DataFrame,
    columns: Iterable[str],
    vocabulary: DataFrame | None = None,
    suffix: str = "",
    on_missing: str = "error",
) -> DataFrame:
    """Replace (or, with ``suffix``, add) a double code for each listed column.

    Without a suffix each encoded column keeps its name but moves to the end
    of the schema in list order, as Spark ML's fit/transform/rename idiom does.
    With a suffix, code columns ``<name><suffix>`` are appended and the values
    kept.  ``on_missing='error'`` fails on a NULL or unseen value;
    ``'reserve'`` gives them the column's vocabulary size (one past the
    largest code).  Pass a materialised ``vocabulary`` (for example from
    ``fit_vocabulary`` followed by a checkpoint) to avoid refitting.
    """
    cols = names_in(df.columns, columns)
    if vocabulary is None:
        from tabprep.session import materialize

        vocabulary = materialize(fit_vocabulary(df, cols))
    sizes = _vocab_sizes(vocabulary) if on_missing == "reserve" else {}

    out = df
    code_exprs: dict[str, Column] = {}
    for i, c in enumerate(cols):
        v = vocabulary.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__v{i}"), F.col("code").alias(f"__c{i}"))
        out = out.join(v, as_text(df, c) == F.col(f"__v{i}"), "left")
        code = F.col(f"__c{i}")
        if on_missing == "error":
            expr = F.when(qcol(c).isNull(), F.raise_error(F.lit(f"NULL value in encoded column {c}"))).when(
                code.isNull(), F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), as_text(df, c)))
            ).otherwise(code)
        elif on_missing == "reserve":
            expr = F.coalesce(code, F.lit(float(sizes.get(c, 0))))
        else:
            raise ValueError("on_missing must be 'error' or 'reserve'")
        code_exprs[c] = expr.cast("double")

    if suffix:
        return out.select(*[qcol(c) for c in df.columns], *[code_exprs[c].alias(c + suffix) for c in cols])
    keep = [qcol(c) for c in df.columns if c not in code_exprs]
    return out.select(*keep, *[code_exprs[c].alias(c) for c in cols])


def apply_vocabulary(df: DataFrame, columns: Iterable[str], vocabulary: DataFrame, suffix: str = "_code") -> DataFrame:
    """Encode with a saved vocabulary; NULL and unseen values get the reserved code."""
    return label_encode(df, columns, vocabulary, suffix=suffix, on_missing="reserve")
