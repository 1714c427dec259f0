"""Name handling: every name is back-quoted, so '/', '.' and spaces are safe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Column by exact name, safe for dots, slashes and back-quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def as_text(df: DataFrame, name: str) -> Column:
    """A cell as text: strings unchanged, numbers in their canonical form."""
    dtype = df.schema[name].dataType
    c = qcol(name)
    return c if isinstance(dtype, T.StringType) else c.cast("string")


def unpivot_pairs(df: DataFrame, names: list[str], value_fn) -> Column:
    """An array of (column_name, value) structs, to be exploded into rows."""
    return F.array(*[
        F.struct(F.lit(n).alias("column_name"), value_fn(n).alias("value")) for n in names
    ])
