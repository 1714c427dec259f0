"""Strict text-to-double conversion and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, fraction and exponent, or NaN / Infinity
# in any letter case.  Units, separators and type suffixes are not numbers.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
SPECIAL_TEXT = r"^(?i)([+-]?infinity|nan)$"


def to_double(c: Column, dtype: T.DataType | None = None) -> Column:
    """Convert to double; malformed text becomes NULL instead of failing.

    Text is trimmed of surrounding blanks first.  Numeric and boolean input is
    cast directly, which is exact for integers.
    """
    if dtype is not None and not isinstance(dtype, T.StringType):
        return c.try_cast("double")
    text = F.trim(c.cast("string"))
    ok = text.rlike(NUMBER_TEXT) | text.rlike(SPECIAL_TEXT)
    return F.when(ok, text.try_cast("double"))


def is_missing(c: Column, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()
