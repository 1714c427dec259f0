"""Complete tables for the price model, and what equipment adds to a price."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import RAW_COLUMNS, PipelineConfig
from tabprep.functions.columns import qcol
from tabprep.operators.cleaning import latest_per_key
from tabprep.operators.encoding import category_counts, rank_codes
from tabprep.operators.filling import OUTER_BLANKS, common_spellings, folded
from tabprep.operators.listing_history import tied_rows
from tabprep.plans import stages
from tabprep.plans.history import repost_clusters
from tabprep.plans.listing_jobs import LISTING_MILEAGES_SQL, config_for, listings, prepared
from tabprep.plans.repairs import FILLED_NUMBERS, repair_cells
from tabprep.plans.sqlgen import CATEGORICAL, clean, prepared_select, q
from tabprep.session import Scratch, work_dir
from tabprep.sources.outputs import replace_table


def merge_category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every categorical value of the prepared listings with its rows and the common spelling of its category."""
    cfg = config_for(spark, tables_dir)
    counts = category_counts(prepared(spark, tables_dir, cfg), cfg.categorical_columns).filter("value is not null")
    counts = Scratch(spark, "category_variants").keep(counts)
    variants = counts.withColumn("folded", folded(F.col("value"))).withColumnRenamed("value", "variant")
    return variants.join(common_spellings(counts), ["column_name", "folded"]).select("column_name", "variant", "n_rows", "category")


def _with_km(spark: SparkSession, tables_dir: str) -> PipelineConfig:
    return replace(config_for(spark, tables_dir), mileage_in_km=True)


def fill_missing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories and numbers of every listing row, with missing cells filled from similar cars and their number."""
    cfg = _with_km(spark, tables_dir)
    rows = stages.prepare_stage(listings(spark, tables_dir).select(*RAW_COLUMNS), cfg, carry=["id"])
    rows = rows.select("id", *cfg.categorical_columns, *FILLED_NUMBERS)
    return repair_cells(rows, cfg, Scratch(spark, "fill_missing_cells"), count="n_filled").withColumnRenamed("mileage", "km")


# What tells the scrapes of all listings apart.
SCRAPE = ("id", "scraped_at")


def _prepared_scrapes(scraped: DataFrame, cfg: PipelineConfig) -> DataFrame:
    return stages.prepare_stage(scraped.select("scraped_at", *RAW_COLUMNS), cfg, SCRAPE)


def latest_scrapes(rows: DataFrame, scraped: DataFrame) -> DataFrame:
    """Of rows made from scrapes, those of each listing's latest one; listings whose latest scrape has differing rows are left out.

    All joins are by the id alone, by which the latest rows are spread already,
    so whole rows are shuffled once.
    """
    tied = tied_rows(scraped, "id", "scraped_at").groupBy("id").agg(F.max("scraped_at").alias("__tied_at"))
    latest = latest_per_key(rows, "id", "scraped_at").join(tied, "id", "left")
    return latest.filter("__tied_at is null or __tied_at < scraped_at").drop("__tied_at", "scraped_at")


def train_test_dataset(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Numeric training and test rows of all priced listings; written as a table with one folder for each split.

    Reposts of one car stay in one split.  Spellings, fills and category codes are
    learned from the training rows alone, so nothing in a test row changes them.
    """
    cfg, scratch, carry = _with_km(spark, tables_dir), Scratch(spark, "train_test_dataset"), ["id", "split"]
    scraped = listings(spark, tables_dir)
    # Flags and dates are derived before anything is shuffled, as the texts are much longer.
    rows = latest_scrapes(stages.feature_stage(_prepared_scrapes(scraped, cfg), cfg, SCRAPE, keep_incomplete=True), scraped)
    rows = rows.filter("brand is not null and model is not null and price > 0 and price < double('infinity')")
    split = F.when(F.col("cluster_id") % 5 == 0, "test").otherwise("train").alias("split")
    rows = rows.join(repost_clusters(spark, tables_dir).select("id", split), "id")
    features = scratch.keep(repair_cells(rows, cfg, scratch, F.col("split") == "train"))
    counts = category_counts(features.filter("split = 'train'"), cfg.categorical_columns).filter("value is not null")
    encoded = stages.encode_stage(features, cfg, scratch.keep(rank_codes(counts)), carry, on_missing="reserve")
    written = replace_table(encoded, output_path or work_dir(spark, "train_test_table"), partition_by=["split"])
    return written.select(*[qcol(c) for c in encoded.columns])


def _cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all pairs of columns over this task's rows, by position in the flattened matrix."""
    total = 0.0
    for batch in batches:
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        total = total + (values.T @ values).ravel()
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["position", "total"])


def within_group_regression(rows: DataFrame, groups: list[str], inputs: list[str], target: str):
    """Least squares with a constant for each group: coefficients, standard errors and the sums of the inputs.

    The values less their group's mean have the same coefficients without any
    constants, so only one small matrix of cross products reaches the driver.
    Coefficients and errors are None if the data do not determine them.
    """
    names = [*inputs, target]
    means = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"), *[F.sum(qcol(c)).alias(f"__sum_{c}") for c in names])
    size = means.agg(F.count(F.lit(1)).alias("groups"), F.sum("__n").alias("rows"), *[F.sum(f"__sum_{c}").alias(c) for c in inputs]).first()
    centred = rows.join(means, groups).select(*[(qcol(c) - F.col(f"__sum_{c}") / F.col("__n")).alias(c) for c in names])
    sums = centred.mapInArrow(_cross_products, "position long, total double").groupBy("position").agg(F.sum("total").alias("total"))
    products = np.zeros(len(names) ** 2)
    for row in sums.collect():
        products[row["position"]] = row["total"]
    products = products.reshape(len(names), -1)
    among, with_target = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.diag(among))
    free = (size["rows"] or 0) - len(inputs) - size["groups"]
    if free <= 0 or (scale < 1e-9).any() or np.linalg.matrix_rank(among / np.outer(scale, scale), tol=1e-9, hermitian=True) < len(inputs):
        return None, None, size
    inverse = np.linalg.inv(among / np.outer(scale, scale)) / np.outer(scale, scale)
    found = inverse @ with_target
    left = max(products[-1, -1] - found @ with_target, 0.0)
    return found, np.sqrt(left / free * np.diag(inverse)), size


def equipment_price_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each equipment item, a year and 10,000 km add to the logarithm of a price within one brand and model.

    ``price_effect`` is the share by which the price changes.  Over the latest
    complete listings with a price.
    """
    cfg = _with_km(spark, tables_dir)
    scraped = listings(spark, tables_dir)
    rows = stages.feature_stage(latest_scrapes(_prepared_scrapes(scraped, cfg), scraped).drop("id"), cfg)
    finite = "price > 0 and price < double('infinity') and abs(mileage) < double('infinity')"
    flags = [t.flag for t in cfg.terms]
    rows = Scratch(spark, "equipment_price_effects").keep(rows.filter(finite).select(
        "brand", "model", *[qcol(f).cast("double").alias(f) for f in flags], F.col("year").cast("double").alias("year"),
        (F.col("mileage") / 10000).alias("km_10000"), F.log("price").alias("log_price")))
    terms = [*flags, "year", "km_10000"]
    found, errors, sums = within_group_regression(rows, ["brand", "model"], terms, "log_price")
    out = [(term, *((float(found[i]), float(errors[i]), float(np.expm1(found[i]))) if found is not None else (None,) * 3),
            int(sums[term] or 0) if term in flags else None) for i, term in enumerate(terms)]
    return spark.createDataFrame(out, "term string, coefficient double, std_error double, price_effect double, n_with long")


# ---------------------------------------------------------------- reference SQL

_VARIANTS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {q(c)} AS variant, count(*) AS n_rows FROM p WHERE {q(c)} IS NOT NULL "
                               f"GROUP BY ALL" for c in CATEGORICAL)

CATEGORY_VARIANTS_SQL = (
    f"WITH p AS ({prepared_select()}), v AS (SELECT *, trim(variant, '{OUTER_BLANKS}') AS spelling FROM ({_VARIANTS})), "
    "s AS (SELECT column_name, spelling, sum(n_rows) AS n FROM v GROUP BY ALL), b AS (SELECT column_name, lower(spelling) AS folded, "
    "first(spelling ORDER BY n DESC, spelling) AS category FROM s GROUP BY ALL) SELECT v.column_name, variant, n_rows, category "
    "FROM v JOIN b ON b.column_name = v.column_name AND b.folded = lower(v.spelling)")


def _typical(column: str, keys: tuple[str, ...]) -> str:
    """The most frequent category or the lower median of a column, for each group of rows."""
    of = "".join(f"{q(k)}, " for k in keys)
    present = " AND ".join(f"{q(c)} IS NOT NULL" for c in (*keys, column))
    counts = f"SELECT {of}{q(column)} AS v, count(*) AS n FROM r WHERE {present} GROUP BY ALL"
    if column in CATEGORICAL:
        return f"SELECT {of}first(v ORDER BY n DESC, v) AS v FROM ({counts}) GROUP BY ALL"
    return f"SELECT {of}quantile_disc({q(column)}, 0.5) AS v FROM r WHERE {present} GROUP BY ALL"


_FILLED = [c for c in (*CATEGORICAL, "door_count", "fiscal_power", "year", "km") if c not in ("brand", "model")]
_GROUPS = {"both": ("brand", "model"), "one": ("brand",), "every": ()}
_FILL_TABLES = ", ".join(f"{q(f'{name}_{c}')} AS ({_typical(c, keys)})" for name, keys in _GROUPS.items() for c in _FILLED)


def _fill(column: str) -> str:
    found = [f"(SELECT v FROM {q(f'{name}_{column}')} g" + (" WHERE " if keys else "")
             + " AND ".join(f"g.{q(k)} = r.{q(k)}" for k in keys) + ")" for name, keys in _GROUPS.items()]
    return f"coalesce({q(column)}, {', '.join(found)})"


FILLED_LISTINGS_SQL = (
    f"WITH m AS ({CATEGORY_VARIANTS_SQL}), k AS (SELECT DISTINCT mileage, km FROM ({LISTING_MILEAGES_SQL})), r AS (SELECT id, "
    + ", ".join(f"(SELECT category FROM m WHERE column_name = '{c}' AND variant = {clean(c)}) AS {q(c)}" for c in CATEGORICAL)
    + ", door_count, fiscal_power, year, (SELECT CASE WHEN isfinite(km) THEN km END FROM k WHERE k.mileage = l.mileage) AS km "
    f"FROM car_listings l), {_FILL_TABLES}, f AS (SELECT id, brand, model, "
    + ", ".join(f"{_fill(c)} AS {q(c)}" for c in _FILLED) + ", "
    + " + ".join(f"CAST({q(c)} IS NULL AND {_fill(c)} IS NOT NULL AS INTEGER)" for c in _FILLED) + " AS n_filled FROM r) SELECT id, "
    + ", ".join(q(c) for c in (*CATEGORICAL, "door_count", "fiscal_power", "year", "km")) + ", n_filled FROM f")
