"""The preprocessing job run from one YAML configuration file.

The file names the input and the outputs under ``paths`` (``raw_data``,
``interim_data.feature_engineering``, ``interim_data.variable_encoding`` and
``processed_data``) and everything about the columns under ``preprocessing`` (see
``PipelineConfig.from_mapping``).  It is read anew, as UTF-8, for each run.
"""

from __future__ import annotations

import os
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabprep.config import PipelineConfig
from tabprep.plans.preprocess import OutputPaths, run_pipeline
from tabprep.session import read_text
from tabprep.sources.csv_files import read_csv


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """The content of a configuration file on this machine or on storage that Spark can reach."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return yaml.safe_load(file) or {}
    return yaml.safe_load(read_text(spark, path)) or {}


def output_paths(settings: dict[str, Any], final: str | None = None) -> OutputPaths:
    """The configured paths; snapshots without one lie beside the final table."""
    paths = settings.get("paths") or {}
    final = final or paths.get("processed_data")
    if not final:
        raise ValueError("no output: set paths.processed_data or name a path")
    interim = paths.get("interim_data") or {}
    return OutputPaths(interim.get("feature_engineering") or f"{final}.featured",
                       interim.get("variable_encoding") or f"{final}.encoded", final)


def read_raw(spark: SparkSession, path: str, config: PipelineConfig, schema: T.StructType | None = None) -> DataFrame:
    """Raw listings from Parquet, or from CSV with a header and inferred types.

    In CSV the date column stays text: inference would read it in the session's
    time zone and by its own rules instead of the configured format.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    inferred = schema or read_csv(spark, path).schema
    return read_csv(spark, path, T.StructType([
        T.StructField(f.name, T.StringType() if f.name == config.date_column else f.dataType) for f in inferred]))


def preprocess_from_config_file(spark: SparkSession, path: str, source: str | None = None, final: str | None = None,
                                as_of=None, schema: T.StructType | None = None) -> DataFrame:
    """Run the whole job as the file says; returns the written final table.

    ``source``, ``final`` and ``as_of`` replace the input, the output and the run
    date that the file names.  Without any run date, today's is taken once.
    """
    settings = read_settings(spark, path)
    config = PipelineConfig.from_mapping(settings)
    config = config.with_as_of(as_of or config.as_of)
    source = source or (settings.get("paths") or {}).get("raw_data")
    if not source:
        raise ValueError("no input: set paths.raw_data or name a path")
    return run_pipeline(spark, read_raw(spark, source, config, schema), config, output_paths(settings, final))
