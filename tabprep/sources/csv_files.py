"""CSV files in and out.

``read_csv`` reads foreign files in Spark's default dialect.  ``write_csv`` and
``read_written_csv`` use a dialect that survives a round trip: values are quoted with double quotes and quotes inside are doubled; backslashes
are ordinary characters.  NULL is an empty unquoted field and the empty string
a quoted empty field, so the two stay distinct.  Leading and trailing blanks
are kept.  NaN and infinities use Spark's default texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text read back as NULL from an unquoted empty field.  The reader needs a
# marker distinct from the empty string so that a quoted empty field stays ''.
# U+FDD0 is set aside for uses like this and never part of a text.
NULL_MARKER = "\ufdd0"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read CSV files with a header in Spark's default dialect.

    Without ``schema`` the types are inferred with an extra pass over the data
    (``inferSchema``); pass a schema to read in one pass.  Empty and quoted
    empty cells read as NULL, short rows are padded with NULL and extra fields
    are dropped.  Extra reader options override the defaults.
    """
    reader = spark.read.option("header", "true").options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back to exactly the rows written."""
    # Only texts can hold line breaks; files without them are read in splits.
    texts = any(isinstance(field.dataType, T.StringType) for field in schema)
    return spark.read.options(**READ_OPTIONS, multiLine=texts).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> None:
    """Write a folder of CSV part files with a header, in the round-trip dialect.

    ``mode='overwrite'`` replaces the folder's content; the default refuses to
    touch an existing folder.
    """
    # A row of one empty field would be a blank line, which readers skip.
    null = {"nullValue": NULL_MARKER} if len(df.columns) == 1 else {}
    df.write.options(**{**WRITE_OPTIONS, **null, **options}).mode(mode).csv(path)
