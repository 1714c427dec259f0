"""Tables at configured paths: plain Parquet or CSV folders that any Spark reader opens.

``replace_table`` lets Spark write the rows to a new folder beside the target and
then gives that folder the target's name.  Readers see the earlier rows or the
new ones, never a part or a mixture, and a job may read the table that it
replaces.  Nothing is deleted: what the target held before stays beside it as
``_<name>.replaced-<time>``, which readers of the parent folder skip, until its
owner removes it.  On an object store, where folders cannot be renamed, the
file system copies them instead.
"""

from __future__ import annotations

import json
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabprep.session import exists, list_names, new_version, read_text, rename, write_text
from tabprep.sources.csv_files import read_written_csv, write_csv

# A note on the run that wrote a folder; readers skip names that begin with "_".
RUN_NOTE = "_run.json"


def beside(path: str, kind: str) -> str:
    """A new name in the folder that holds ``path``, which readers of that folder skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden = f"_{name}.{kind}-{new_version()}"
    return f"{parent}/{hidden}" if parent or path.startswith("/") else hidden


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Give a finished folder the name ``path``; what had that name is set aside."""
    if exists(spark, path):
        rename(spark, path, beside(path, "replaced"))
    rename(spark, written, path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Iterable[str] = (),
                  run: dict | None = None) -> DataFrame:
    """Write ``df`` to ``path`` in place of what was there; returns the written rows.

    The result reads the folder back, so what later steps see and what the
    folder holds cannot differ.  ``run`` is kept in a note inside the folder.
    """
    spark, path, parts = df.sparkSession, path.rstrip("/"), list(partition_by)
    written = beside(path, "writing")
    if fmt == "csv":
        write_csv(df, written)
    else:
        writer = df.write.partitionBy(*parts) if parts else df.write
        writer.format(fmt).save(written)
    if run is not None:
        write_text(spark, f"{written}/{RUN_NOTE}", json.dumps(run))
    put_in_place(spark, written, path)
    return read_table_at(spark, path, df.schema, fmt)


def read_table_at(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of a folder written by ``replace_table``, with their types and column order."""
    if fmt == "csv":
        return read_written_csv(spark, path, schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*[f"`{c}`" for c in schema.fieldNames()])


def written_by(spark: SparkSession, path: str, run: dict) -> bool:
    """Whether ``path`` holds the finished output of just this run."""
    note = f"{path.rstrip('/')}/{RUN_NOTE}"
    return exists(spark, note) and json.loads(read_text(spark, note)) == run


def append_rows(df: DataFrame, path: str) -> None:
    """Add Parquet files to a folder whose readers fold its rows, so that rows added twice do no harm."""
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """All rows appended to ``path``, or ``empty`` if there are none yet."""
    return spark.read.parquet(path) if exists(spark, path) else empty


def fold_files(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], most_files: int) -> None:
    """Replace the rows of a folder with more than ``most_files`` files by their fold.

    Rows that another writer appends meanwhile would be set aside, so call it
    only while nothing else writes to ``path``.
    """
    if len(list_names(spark, path)) > most_files:
        replace_table(fold(spark.read.parquet(path)), path)
