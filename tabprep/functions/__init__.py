"""Column expressions shared by the operators; all JVM-side Spark SQL."""

from tabprep.functions.columns import qcol, string_columns, floating_columns
from tabprep.functions.sentinel import is_sentinel
from tabprep.functions.numeric import to_double, is_missing
from tabprep.functions.dates import parse_date_text, utc_date, parse_utc_text

__all__ = [
    "qcol", "string_columns", "floating_columns", "is_sentinel", "to_double",
    "is_missing", "parse_date_text", "utc_date", "parse_utc_text",
]
