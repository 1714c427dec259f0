"""The configured preprocessing job, its restart logic and incremental loads.

``run_pipeline`` scans the raw listings once: the featured stage is written to
its configured path and everything after it reads that snapshot, so the
vocabulary fit and the encoding joins never re-read raw data.  Outputs are plain
folders at the configured paths (see ``tabprep.sources.outputs``): a stopped run
leaves nothing visible, a rerun replaces what readers see, and a restart that
finds the featured snapshot of the same input and configuration continues from
it without touching the raw table.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import RAW_COLUMNS, PipelineConfig
from tabprep.operators.encoding import fit_vocabulary
from tabprep.operators.profiling import missing_counts
from tabprep.plans import stages
from tabprep.plans.listing_jobs import ENCODED_LISTINGS_SQL, config_for, featured
from tabprep.plans.repairs import repair_cells
from tabprep.plans.sqlgen import featured_select, prepared_select, q
from tabprep.session import Scratch, file_stamp, list_names, make_folder, new_version, renamer, work_dir
from tabprep.sources.outputs import beside, read_table_at, replace_table, written_by
from tabprep.tables import read_table


# Folders of batches that move into their table at the same time, as each waits for the file system.
MOVES_AT_ONCE = 16


@dataclass(frozen=True)
class OutputPaths:
    """Where a run writes its two snapshots and its result.

    A path that ends in ``.csv`` becomes a folder of CSV files, any other one Parquet.
    """

    featured: str
    encoded: str
    final: str

    @classmethod
    def below(cls, folder: str) -> "OutputPaths":
        return cls(f"{folder}/featured", f"{folder}/encoded", f"{folder}/final.csv")


def path_format(path: str) -> str:
    return "csv" if path.rstrip("/").endswith(".csv") else "parquet"


def run_key(raw: DataFrame, config: PipelineConfig) -> dict:
    """Identity of a run: input files, configuration and run date.

    Input files are identified by path, length and time of change, so a file
    that is replaced is new input.  An input without files (built in memory)
    gets a unique key, so a restart never reuses another input's snapshot.
    """
    files = [file_stamp(raw.sparkSession, f) for f in sorted(raw.inputFiles())]
    if not files:
        files = [new_version()]
    digest = hashlib.sha256(json.dumps([files, repr(config)], sort_keys=True).encode()).hexdigest()[:16]
    return {"key": digest, "as_of": str(config.as_of)}


def run_pipeline(spark: SparkSession, raw: DataFrame, config: PipelineConfig, paths: OutputPaths | str,
                 resume: bool = True) -> DataFrame:
    """Prepare, featurise, encode and write; returns the written final table.

    On request of the configuration, spellings are merged and missing cells
    filled before incomplete rows are dropped.

    With ``resume``, a finished featured snapshot of the same input and
    configuration is read instead of ``raw``.  One folder as ``paths`` holds all outputs.
    """
    paths = OutputPaths.below(paths) if isinstance(paths, str) else paths
    run = run_key(raw, config)
    features = stages.feature_stage(stages.prepare_stage(raw, config, complete_only=True), config)
    if resume and written_by(spark, paths.featured, run):
        features = read_table_at(spark, paths.featured, features.schema, path_format(paths.featured))
    else:
        if config.merge_categories or config.fill_missing:
            prepared = stages.prepare_stage(raw, config)
            repaired = repair_cells(prepared, config, Scratch(spark, "repairs"), merge=config.merge_categories, fill=config.fill_missing)
            features = stages.feature_stage(repaired, config)
        features = replace_table(features, paths.featured, path_format(paths.featured), run=run)
    vocabulary = Scratch(spark, "vocabulary").keep(fit_vocabulary(features, config.categorical_columns))
    encoded = stages.encode_stage(features, config, vocabulary)
    encoded = replace_table(encoded, paths.encoded, path_format(paths.encoded))
    return replace_table(encoded, paths.final, path_format(paths.final))


def preprocess_listings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole configured job over the folder's raw listings."""
    cfg = config_for(spark, tables_dir)
    raw = read_table(spark, tables_dir, "car_listings").select(*RAW_COLUMNS)
    return run_pipeline(spark, raw, cfg, OutputPaths.below(output_root or work_dir(spark, "preprocess")))


def encoded_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN cells left in the final encoded table, per column."""
    return missing_counts(preprocess_listings(spark, tables_dir))


def stage_snapshot_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the featured listings at a path and continue with the saved rows."""
    return replace_table(featured(spark, tables_dir), path or work_dir(spark, "featured_snapshot"))


def partitioned_feature_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the featured listings partitioned by publication year and month; read them back."""
    months = ["publication_Year", "publication_Month"]
    # Rows of a month meet in few tasks, as many as its size asks for, so the number of files stays low.
    rows = featured(spark, tables_dir).hint("rebalance", *months)
    return replace_table(rows, path or work_dir(spark, "featured_by_month"), partition_by=months)


def csv_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the prepared listings as a CSV folder in place of what it held; read them back."""
    from tabprep.plans.listing_jobs import prepared

    return replace_table(prepared(spark, tables_dir), path or work_dir(spark, "csv_sink"), "csv")


def incremental_feature_load(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load the featured rows of completed batches not loaded yet; return the table."""
    path = path or work_dir(spark, "featured_by_batch")
    load_new_batches(spark, tables_dir, path)
    return read_featured_batches(spark, tables_dir, path)


def load_new_batches(spark: SparkSession, tables_dir: str, path: str) -> list[str]:
    """Add one partition folder for each completed batch that has none; returns their names.

    The folders are written beside the table and then moved into it one by one,
    so a batch is there in full or not at all, and its folder is the record that
    it is loaded.  A stopped load is simply run again.  When two loads run at
    once, the first to finish a batch keeps its place and the other's copy stays
    outside the table.
    """
    make_folder(spark, path)
    present = [(int(name.removeprefix("batch_id=")),) for name in list_names(spark, path) if name.startswith("batch_id=")]
    batches = read_table(spark, tables_dir, "scrape_batches").filter("format = 'rows' AND status = 'complete'")
    new = batches.select("batch_id").distinct().join(spark.createDataFrame(present, "batch_id bigint"), "batch_id", "left_anti")
    rows = featured(spark, tables_dir, carry=["batch_id"]).join(new, "batch_id", "left_semi")
    written = beside(path, "loading")
    rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(written)
    names, move = [name for name in list_names(spark, written) if name.startswith("batch_id=")], renamer(spark, path)
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        moved = list(pool.map(lambda name: _move_new(move, f"{written}/{name}", f"{path}/{name}"), names))
    return [name for name, done in zip(names, moved) if done]


def _move_new(move: Callable[[str, str], None], folder: str, target: str) -> bool:
    """Move a folder to a name unless that is taken; says whether it was moved."""
    try:
        move(folder, target)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def read_featured_batches(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """The rows of all loaded batches."""
    return read_table_at(spark, path, featured(spark, tables_dir, carry=["batch_id"]).schema)


# ---------------------------------------------------------------- reference SQL

FEATURED_SNAPSHOT_SQL = featured_select()

PARTITIONED_EXPORT_SQL = featured_select()

CSV_ROUND_TRIP_SQL = prepared_select()

ENCODED_TYPES = (
    [("door_count", "double"), ("fiscal_power", "double"), ("mileage", "double"), ("price", "double"),
     ("year", "double"), ("publication_Year", "double"), ("publication_Month", "double"),
     ("publication_Day", "double"), ("publication_Weekday", "int"), ("Is_Weekend", "int"),
     ("Days_since_posted", "double")]
    + [(t, "int") for t in ("Alloy_wheels", "Airbags", "Air_conditioning", "Navigation_system", "Sunroof",
                            "Leather_seats", "Parking_sensors", "Rear_camera", "Electric_windows", "ABS", "ESP",
                            "Cruise_control", "Speed_limiter", "CD_MP3_Bluetooth", "On_board_computer",
                            "Central_locking")]
    + [(c, "double") for c in ("brand", "condition", "fuel_type", "model", "origin", "first_owner", "sector",
                               "seller_city", "transmission")])

ENCODED_NULL_REPORT_SQL = f"WITH e AS ({ENCODED_LISTINGS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE isnan({q(c)}))" if t == "double" else "CAST(0 AS BIGINT)") + " AS n_nan FROM e"
    for c, t in ENCODED_TYPES)

INCREMENTAL_LOAD_SQL = (
    f"SELECT * FROM ({featured_select(carry=('batch_id',))}) WHERE batch_id IN (SELECT batch_id FROM "
    "scrape_batches WHERE format = 'rows' AND status = 'complete')")
