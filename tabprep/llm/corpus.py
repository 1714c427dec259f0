"""What the corpus operators share: reading tables and tokenizer files, and plain id and text columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One Parquet table of a folder of tables, on any file system that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file; the folder defaults to the one TOKENIZER_DIR names.

    It is read where the job is planned and travels with the tasks, so executors
    need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Columns ``id`` and ``text`` alone, with null texts as empty ones.

    Other columns are left behind, so their names cannot clash with those that
    an operator adds.
    """
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def id_field(docs: DataFrame, id_col: str) -> T.StructField:
    return T.StructField(id_col, docs.schema[id_col].dataType, True)


def with_id(docs: DataFrame, id_col: str, fields: str) -> T.StructType:
    """Schema of the id column followed by ``fields``, which are written as DDL."""
    return T.StructType([id_field(docs, id_col), *T.StructType.fromDDL(fields).fields])

