"""In-place casts of listed columns."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabprep.config import names_in
from tabprep.functions.columns import qcol
from tabprep.functions.numeric import to_double


def flags_to_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast listed columns to int in place: true 1, false 0, NULL stays NULL.

    Absent names are skipped.  Non-boolean text that is not an integer gives NULL.
    """
    todo = set(names_in(df.columns, columns))
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c not in todo:
            out.append(qcol(c))
        elif isinstance(types[c], T.BooleanType):
            out.append(qcol(c).cast("int").alias(c))
        else:
            out.append(qcol(c).try_cast("int").alias(c))
    return df.select(*out)


def cast_to_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast listed columns to double in place; malformed text becomes NULL.

    No units or separators are stripped: '124 500', '1,5' and '8 CV' are NULL.
    Absent names are skipped.
    """
    todo = set(names_in(df.columns, columns))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        to_double(qcol(c), types[c]).alias(c) if c in todo else qcol(c) for c in df.columns
    ])
