"""Asking-price model trained on the encoded listings with Spark ML.

Gradient-boosted trees learn the log of the price from the 35 other encoded
columns; NULL and NaN cells become -1, a value no real feature takes, so trees
can split missing values apart.  Training and scoring are distributed Spark ML
jobs; the fitted model and the held-out predictions are written out.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import PipelineConfig
from tabprep.operators.casting import cast_to_double, flags_to_int
from tabprep.operators.encoding import fit_vocabulary, label_encode
from tabprep.plans import stages
from tabprep.plans.exports import csv_scan, typed_rows
from tabprep.plans.listing_jobs import ENCODED_LISTINGS_SQL, config_for, featured
from tabprep.plans.preprocess import ENCODED_TYPES
from tabprep.session import Scratch, materialize, new_version, work_dir
from tabprep.sources.outputs import beside, put_in_place, replace_table

# Rows whose listing id is a multiple of this are held out for scoring.
HOLDOUT_MODULUS = 5

# Stand-in for a missing feature value.
MISSING = -1.0

# Prices are floored here before taking the log, so placeholders stay finite.
MIN_PRICE = 1.0


def encoded_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded table with the id of the raw row each encoded row came from."""
    cfg = config_for(spark, tables_dir)
    feat = materialize(featured(spark, tables_dir, carry=["id"]))
    vocab = materialize(fit_vocabulary(feat, cfg.categorical_columns))
    return stages.encode_stage(feat, cfg, vocab, carry=["id"])


def fit_price_model(train: DataFrame, features: list[str], seed: int = 7, trees: int = 60) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=6, stepSize=0.1,
                       subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def model_rows(encoded: DataFrame, features: list[str], carry: Iterable[str] = ()) -> DataFrame:
    """``carry`` columns, the features as doubles with a stand-in for missing ones, and the label if there is a price."""
    cells = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING)).alias(c) for c in features]
    label = [F.log(F.greatest(F.col("price"), F.lit(MIN_PRICE))).alias("label")] if "price" in encoded.columns else []
    return encoded.select(*carry, *cells, *label)


def train_price_model(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Train on listings whose id is not a multiple of 5; score the others."""
    root = output_root or work_dir(spark, "price_model")
    enc = encoded_with_ids(spark, tables_dir)
    features = [c for c in enc.columns if c not in ("id", "price")]
    labelled = model_rows(enc, features, ["id", "price"])
    held = (F.col("id") % HOLDOUT_MODULUS) == 0
    train = materialize(labelled.filter(~held))
    model = fit_price_model(train, features)
    model.write().save(f"{root}/model/{new_version()}")
    scored = model.transform(labelled.filter(held)).select(
        "id", "price", F.exp(F.col("prediction")).alias("predicted_price"))
    return replace_table(scored, f"{root}/predictions")


def save_price_estimator(featured_rows: DataFrame, config: PipelineConfig, path: str, trees: int = 60) -> None:
    """Fit category codes and a price model on featured listings and save both in one folder.

    The folder gets its name when it is complete, so a reader never pairs a model
    with the codes of another.
    """
    spark = featured_rows.sparkSession
    written = beside(path, "writing")
    vocabulary = replace_table(fit_vocabulary(featured_rows, config.categorical_columns), f"{written}/vocabulary")
    encoded = stages.encode_stage(featured_rows, config, vocabulary)
    features = [c for c in encoded.columns if c != "price"]
    fit_price_model(materialize(model_rows(encoded, features)), features, trees=trees).write().save(f"{written}/model")
    put_in_place(spark, written, path)


def estimate_prices(raw: DataFrame, config: PipelineConfig, path: str, carry: Iterable[str] = ()) -> DataFrame:
    """``carry`` columns and ``predicted_price`` for raw listings, by a saved estimator and its codes.

    No row is dropped: missing cells and unseen categories have codes of their own.
    """
    carry = list(carry)
    rows = stages.feature_stage(stages.prepare_stage(raw, config, carry), config, carry, keep_incomplete=True)
    return estimate_featured(rows, config, path, carry)


def estimate_featured(rows: DataFrame, config: PipelineConfig, path: str, carry: list[str]) -> DataFrame:
    """``estimate_prices`` for rows that have their features already."""
    spark = rows.sparkSession
    rows = cast_to_double(flags_to_int(rows, config.boolean_columns), config.numeric_columns).drop("price")
    rows = label_encode(rows, config.categorical_columns, spark.read.parquet(f"{path}/vocabulary"), on_missing="reserve")
    model = PipelineModel.load(f"{path}/model")
    scored = model.transform(model_rows(rows, [c for c in rows.columns if c not in carry], carry))
    return scored.select(*carry, F.exp("prediction").alias("predicted_price"))


def score_new_listings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Fair prices for newly exported listings, by a model and codes saved from the earlier ones; written as a table."""
    root, cfg = output_root or work_dir(spark, "new_listings"), config_for(spark, tables_dir)
    save_price_estimator(materialize(featured(spark, tables_dir)), cfg, f"{root}/estimator")
    rows = typed_rows(csv_scan(spark, tables_dir), "batch_id", "line_no")
    keys = ["batch_id", "line_no", "id", "asked"]
    estimates = estimate_prices(rows.withColumn("asked", F.col("price")), cfg, f"{root}/estimator", keys)
    return replace_table(estimates.withColumnRenamed("asked", "price"), f"{root}/estimates")


def price_model_backtest(spark: SparkSession, tables_dir: str, year: int = 2025, trees: int = 20) -> DataFrame:
    """For each quarter of the year (UTC), how well a model trained on all earlier listings prices the new cars of the quarter.

    Errors are medians of the absolute difference of log prices; the baseline
    gives every car the median price of the training rows.  Category codes come
    from the training rows too.
    """
    cfg, scratch, root = config_for(spark, tables_dir), Scratch(spark, "backtest_rows"), work_dir(spark, "price_model_backtest")
    rows = scratch.keep(featured(spark, tables_dir, carry=["id", "scraped_at"]).filter("price > 0 and price < double('infinity')"))
    results = []
    for month in (1, 4, 7, 10):
        start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        end = dt.datetime(year + month // 10, (month + 3) % 12, 1, tzinfo=dt.timezone.utc)
        past = rows.filter(F.col("scraped_at") < F.lit(start))
        new = rows.filter((F.col("scraped_at") >= F.lit(start)) & (F.col("scraped_at") < F.lit(end))).join(
            past.select("id").distinct(), "id", "left_anti")
        usual = past.agg(F.count(F.lit(1)).alias("n"), F.median("price").alias("price")).first()
        if not usual["n"] or new.isEmpty():
            continue
        save_price_estimator(past.drop("id", "scraped_at"), cfg, f"{root}/{start.date()}", trees)
        priced = new.drop("id", "scraped_at").withColumn("asked", F.col("price"))
        scored = estimate_featured(priced, cfg, f"{root}/{start.date()}", ["asked"])
        errors = [F.median(F.abs(F.log(m) - F.log("asked"))) for m in (F.lit(usual["price"]), F.col("predicted_price"))]
        results.append((start.date(), usual["n"], *scored.agg(F.count(F.lit(1)), *errors).first()))
    return spark.createDataFrame(results, "quarter_start date, n_train long, n_scored long, baseline_error double, model_error double")


def price_feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every encoded feature with the price and its log.

    Over the encoded listings; for each feature, pairs where the feature is
    NULL or NaN are left out, and the log uses positive prices only.  One
    aggregation computes all correlations; the single result row is unpivoted.
    """
    from tabprep.plans.preprocess import preprocess_listings

    enc = preprocess_listings(spark, tables_dir)
    features = [c for c in enc.columns if c != "price"]

    def clean(c):
        x = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(x), x)

    log_price = F.when(F.col("price") > 0, F.log("price"))
    aggs = []
    for i, c in enumerate(features):
        x = clean(c)
        aggs += [F.count(F.when(x.isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"), 1)).alias(f"n__{i}"),
                 F.corr(x, clean("price")).alias(f"r__{i}"),
                 F.corr(x, log_price).alias(f"l__{i}")]
    one = enc.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n__{i}").alias("n_pairs"),
                        F.col(f"r__{i}").alias("corr_price"), F.col(f"l__{i}").alias("corr_log_price"))
               for i, c in enumerate(features)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# ---------------------------------------------------------------- reference SQL

PRICE_FEATURE_CORRELATION_SQL = f"WITH e AS ({ENCODED_LISTINGS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE x IS NOT NULL AND p IS NOT NULL) AS n_pairs, "
    f"corr(x, p) AS corr_price, corr(x, lp) AS corr_log_price FROM (SELECT CASE WHEN isnan(CAST(\"{c}\" AS DOUBLE)) "
    f"THEN NULL ELSE CAST(\"{c}\" AS DOUBLE) END AS x, CASE WHEN isnan(price) THEN NULL ELSE price END AS p, "
    f"CASE WHEN price > 0 THEN ln(price) END AS lp FROM e)"
    for c, _ in ENCODED_TYPES if c != "price")
