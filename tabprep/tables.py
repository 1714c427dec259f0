"""Declared schemas of the listing tables and a reader for a folder of tables.

Tables are Parquet files named ``<table>.parquet`` in one folder.  The raw
listings are read with their declared schema, so a drifting file fails loudly
instead of changing types under the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabprep.config import RAW_COLUMNS

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

_RAW_TYPES = {
    "id": L, "door_count": I, "fiscal_power": I, "price": D, "year": I,
}

# The 21 raw listing columns with their types.
RAW_LISTING_FIELDS = [T.StructField(c, _RAW_TYPES.get(c, S), True) for c in RAW_COLUMNS]

# Raw listings as delivered by a scrape batch: raw columns plus delivery metadata.
LISTINGS_SCHEMA = T.StructType(RAW_LISTING_FIELDS + [
    T.StructField("batch_id", L, True),
    T.StructField("scraped_at", TS, True),
])

REVISIONS_SCHEMA = T.StructType([
    T.StructField("id", L, True), T.StructField("revised_at", TS, True), T.StructField("change", S, True),
    T.StructField("price", D, True), T.StructField("mileage", S, True), T.StructField("condition", S, True),
    T.StructField("equipment", S, True),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("batch_id", L, True), T.StructField("line_no", I, True), T.StructField("line", S, True),
])

BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", L, True), T.StructField("source", S, True), T.StructField("format", S, True),
    T.StructField("started_at", TS, True), T.StructField("finished_at", TS, True),
    T.StructField("status", S, True), T.StructField("reported_rows", L, True), T.StructField("file_name", S, True),
])

SCHEMAS = {
    "car_listings": LISTINGS_SCHEMA,
    "listing_revisions": REVISIONS_SCHEMA,
    "listing_csv_lines": CSV_LINES_SCHEMA,
    "scrape_batches": BATCHES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, with its declared schema when there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 raw columns of the scraped listings (delivery metadata left out)."""
    return read_table(spark, tables_dir, "car_listings").select(*RAW_COLUMNS)


def load_config(spark: SparkSession, tables_dir: str, as_of=None):
    """Pipeline configuration from the folder's column_roles and equipment_terms, with the run date fixed."""
    from tabprep.config import PipelineConfig

    return PipelineConfig.from_tables(
        read_table(spark, tables_dir, "column_roles"), read_table(spark, tables_dir, "equipment_terms")).with_as_of(as_of)
