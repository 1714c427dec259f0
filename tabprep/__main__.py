"""Command line: run the preprocessing job from a YAML configuration file.

    python -m tabprep --config config.yaml [--input raw.csv] [--output /shared/final.csv] [--as-of 2026-01-01]

``tabprep.plans.configured`` describes the file.  CSV input is read with a header
and inferred types (``--schema-from`` a Parquet file skips inference).  Outputs
whose path ends in ``.csv`` are CSV folders, others Parquet.  The session comes
from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tabprep.plans.configured import preprocess_from_config_file


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tabprep", description="Preprocess raw listings into a numeric table.")
    p.add_argument("--config", required=True, help="YAML configuration (read as UTF-8)")
    p.add_argument("--input", help="raw listings: CSV or Parquet (default: the configured path)")
    p.add_argument("--output", help="path of the final table (default: the configured path)")
    p.add_argument("--as-of", help="run date for listing ages (default: the configured one, else today)")
    p.add_argument("--schema-from", help="Parquet file whose schema the CSV input is read with")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("tabprep").getOrCreate()
    schema = spark.read.parquet(args.schema_from).schema if args.schema_from else None
    out = preprocess_from_config_file(spark, args.config, args.input, args.output, args.as_of, schema)
    print(f"wrote {len(out.columns)} columns")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
