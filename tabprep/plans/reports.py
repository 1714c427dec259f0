"""Profiling and data-quality report jobs over the listing tables.

Each job reads the tables it needs, applies the same cleaning rules as the
preprocessing stages and returns a small report table.  All of them are one or
two aggregations with map-side partial aggregation; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import DATE_FEATURES, DEFAULT_TERMS, RAW_COLUMNS, PipelineConfig
from tabprep.functions.columns import as_text, qcol, string_columns
from tabprep.functions.dates import parse_date_text, parse_utc_text
from tabprep.functions.numeric import to_double
from tabprep.functions.sentinel import is_sentinel
from tabprep.operators import cleaning, profiling
from tabprep.plans import stages
from tabprep.plans.listing_jobs import config_for, kept, listings, prepared
from tabprep.plans.sqlgen import (
    NUMERIC_RAW, PREPARED, STRING_RAW, complete_pred, parsed, prepared_select, q, strict_double,
)

# Numeric columns profiled by the statistics report, in report order.
STAT_COLUMNS = ("fiscal_power", "price", "year", "door_count", "mileage")

# Publication times more than this many days before the scrape count as late.
LATE_DAYS = 60


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the prepared listings."""
    return profiling.table_shape(prepared(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value of every prepared column with its row count."""
    return profiling.distinct_values(prepared(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric statistics of the kept listings."""
    return profiling.summary_stats(kept(spark, tables_dir), STAT_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells per prepared column."""
    return profiling.null_counts(prepared(spark, tables_dir))


def row_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows before and after the incomplete-row drop."""
    return profiling.row_retention(prepared(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n listings by id, then scrape time."""
    cols = ["id", "scraped_at", "brand", "model", "price"]
    return profiling.preview(listings(spark, tables_dir).select(*cols), n, ["id", "scraped_at"])


def listing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the prepared listings and of the kept ones, in one job."""
    p = prepared(spark, tables_dir)
    return profiling.profile(p, {"prepared": F.lit(True), "kept": cleaning.complete_row(p)}, NUMERIC_RAW)


def missing_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per scrape batch and prepared column after sentinel cleaning."""
    cfg = config_for(spark, tables_dir)
    raw = listings(spark, tables_dir).select("batch_id", *RAW_COLUMNS)
    p = stages.prepare_stage(raw, cfg, carry=["batch_id"])
    return profiling.missing_by_group(p, "batch_id", [c for c in p.columns if c != "batch_id"])


def sentinel_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per string column: sentinel cells, NULL cells and literal 'NaN' texts."""
    df = listings(spark, tables_dir)
    names = string_columns(df)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(names):
        aggs += [
            F.count_if(is_sentinel(qcol(c))).alias(f"s__{i}"),
            F.count_if(qcol(c).isNull()).alias(f"z__{i}"),
            F.count_if(qcol(c) == F.lit("NaN")).alias(f"t__{i}"),
        ]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"s__{i}").alias("n_sentinel"),
                        F.col(f"z__{i}").alias("n_null"), F.col(f"t__{i}").alias("n_text_nan"))
               for i, c in enumerate(names)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication date texts that do not parse, with their row counts."""
    cfg = config_for(spark, tables_dir)
    d = qcol(cfg.date_column)
    df = listings(spark, tables_dir).select(d.alias("publication_date"))
    bad = df.filter(F.col("publication_date").isNotNull() & parse_date_text(F.col("publication_date"), cfg.date_format).isNull())
    return bad.groupBy("publication_date").agg(F.count(F.lit(1)).alias("n_rows"))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL numeric cells that the double conversion turns into NULL."""
    df = listings(spark, tables_dir).select(*NUMERIC_RAW)
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value"),
                 (qcol(c).isNotNull() & to_double(qcol(c), types[c]).isNull()).alias("fails"))
        for c in NUMERIC_RAW])).alias("p")).select("p.*")
    return pairs.filter("fails").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the feature stage drops, with the reason, as a lazy DataFrame."""
    cfg = config_for(spark, tables_dir)
    carry = ["id", "batch_id", "scraped_at"]
    raw = listings(spark, tables_dir).select(*carry, *[c for c in RAW_COLUMNS if c != "id"])
    p = stages.prepare_stage(raw, cfg, carry=carry)
    reason = stages.quarantine_reason(p, carry)
    return p.select(*carry, reason.alias("reason")).filter(F.col("reason") != "")


def quarantine_incomplete_rows(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the dropped rows with their reasons and return the written table."""
    from tabprep.session import work_dir
    from tabprep.sources.outputs import replace_table

    return replace_table(quarantined(spark, tables_dir), output_root or work_dir(spark, "quarantine"))


def batch_quality(df: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Per delivered batch of raw listings, a table or a stream, the counts of the quality report.

    One projection flags every row and one aggregation counts the flags, so
    the listings are read once.  A cell is missing after cleaning when it is
    NULL, holds the sentinel (strings) or is NaN (floating columns).
    """
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    prepared_cols = [c for c in RAW_COLUMNS if c not in set(cfg.drop_columns)]
    strings = [c for c in RAW_COLUMNS if types[c] == "string"]
    sentinel = {c: F.coalesce(is_sentinel(qcol(c), cfg.sentinel), F.lit(False)) for c in strings}
    any_sentinel = F.lit(False)
    for c in strings:
        any_sentinel = any_sentinel | sentinel[c]
    complete = F.lit(True)
    for c in prepared_cols:
        missing = qcol(c).isNull()
        if c in sentinel:
            missing = missing | sentinel[c]
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(qcol(c))
        complete = complete & ~missing
    text = qcol(cfg.date_column)
    published = parse_utc_text(text, cfg.date_format)
    late = published < (F.col("scraped_at") - F.expr(f"INTERVAL {LATE_DAYS * 24} HOURS"))
    return df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete).alias("n_kept"),
        F.count_if(any_sentinel).alias("n_sentinel"),
        F.count_if(text.isNotNull() & published.isNull()).alias("n_bad_date"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
    )


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered batch: rows, kept rows, rows with sentinels, bad and late dates."""
    return batch_quality(listings(spark, tables_dir), config_for(spark, tables_dir))


def duplicate_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids delivered more than once, with scrape span and price range.

    Rows are first counted per distinct row (copies combine map-side), then
    per id, so the table is read once.
    """
    df = listings(spark, tables_dir)
    distinct_rows = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    good_price = F.when(~F.isnan("price"), F.col("price"))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.min(good_price).alias("min_price"),
        F.max(good_price).alias("max_price"),
    )
    return per_id.filter(F.col("n_rows") > 1).select(
        "id", "n_rows", "n_distinct_rows", "first_scraped_at", "last_scraped_at", "min_price", "max_price")


def exact_duplicate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct listing row."""
    return cleaning.exact_duplicate_removal(listings(spark, tables_dir))


def latest_listing_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent scrape of every listing id."""
    return cleaning.latest_per_key(listings(spark, tables_dir), "id", "scraped_at")


def config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured column role with its presence in the raw and featured schemas."""
    from tabprep.plans.listing_jobs import featured
    from tabprep.tables import read_table

    raw_names = listings(spark, tables_dir).columns
    featured_names = featured(spark, tables_dir).columns
    roles = read_table(spark, tables_dir, "column_roles")

    def present(names):
        return F.array_contains(F.array(*[F.lit(n) for n in names]), F.col("column_name"))

    return roles.select("column_name", "role", present(raw_names).alias("present_raw"),
                        present(featured_names).alias("present_featured"))


# ---------------------------------------------------------------- reference SQL

PREPARED_SHAPE_SQL = f"SELECT count(*) AS n_rows, CAST({len(PREPARED)} AS INTEGER) AS n_columns FROM car_listings"

PREPARED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null FROM ({prepared_select()})"
    for c in PREPARED)

RETAINED_ROWS_SQL = (f"SELECT count(*) AS rows_before, count(*) FILTER (WHERE {complete_pred()}) AS rows_after "
                     f"FROM ({prepared_select()})")

SUMMARY_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    f"max(v) AS max FROM (SELECT {strict_double(q(c))} AS v FROM ({prepared_select()}) WHERE {complete_pred()})"
    for c in STAT_COLUMNS)

FIRST_LISTINGS_SQL = ("SELECT id, scraped_at, brand, model, price FROM car_listings "
                      "ORDER BY id, scraped_at LIMIT 20")

SENTINEL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE contains(lower({q(c)}), "
    f"lower('\\\"nan\\\"'))) AS n_sentinel, count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {q(c)} = 'NaN') AS n_text_nan FROM car_listings"
    for c in STRING_RAW)

DATE_PARSE_FAILURES_SQL = (f"SELECT publication_date, count(*) AS n_rows FROM car_listings WHERE publication_date "
                           f"IS NOT NULL AND ({parsed()}) IS NULL GROUP BY publication_date")

CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({q(c)} AS VARCHAR) AS value, count(*) AS n_rows FROM car_listings "
    f"WHERE {q(c)} IS NOT NULL AND ({strict_double(q(c))}) IS NULL GROUP BY {q(c)}"
    for c in NUMERIC_RAW)

MISSING_BY_BATCH_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {q(c)} IS NULL"
    + (" OR isnan(price)" if c == "price" else "") + f") AS n_missing FROM ({prepared_select(('batch_id',))}) "
    "GROUP BY batch_id" for c in PREPARED)

QUARANTINED_ROWS_SQL = (
    "SELECT id, batch_id, scraped_at, reason FROM (SELECT id, batch_id, scraped_at, concat_ws(',', "
    + ", ".join(f"CASE WHEN {q(c)} IS NULL" + (" OR isnan(price)" if c == "price" else "")
                + f" THEN '{c}' END" for c in PREPARED)
    + f") AS reason FROM ({prepared_select(('id', 'batch_id', 'scraped_at'))})) WHERE reason <> ''")

BATCH_QUALITY_SQL = (
    f"WITH p AS ({prepared_select(('batch_id', 'scraped_at'))}), r AS (SELECT batch_id, "
    + " OR ".join(f"coalesce(contains(lower({q(c)}), lower('\\\"nan\\\"')), false)" for c in STRING_RAW)
    + f" AS sentinel, publication_date IS NOT NULL AND ({parsed()}) IS NULL AS bad_date, "
    f"coalesce(({parsed()}) < timezone('UTC', scraped_at) - INTERVAL {LATE_DAYS * 24} HOUR, false) AS late "
    "FROM car_listings) "
    f"SELECT a.batch_id, a.n_rows, b.n_kept, a.n_sentinel, a.n_bad_date, a.n_late FROM (SELECT batch_id, "
    "count(*) AS n_rows, count(*) FILTER (WHERE sentinel) AS n_sentinel, count(*) FILTER (WHERE bad_date) AS "
    "n_bad_date, count(*) FILTER (WHERE late) AS n_late FROM r GROUP BY batch_id) a JOIN (SELECT batch_id, "
    f"count(*) FILTER (WHERE {complete_pred()}) AS n_kept FROM p GROUP BY batch_id) b USING (batch_id)")

DUPLICATE_LISTINGS_SQL = (
    "SELECT a.id, a.n_rows, b.n_distinct_rows, a.first_scraped_at, a.last_scraped_at, a.min_price, a.max_price "
    "FROM (SELECT id, count(*) AS n_rows, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at, "
    "min(price) FILTER (WHERE NOT isnan(price)) AS min_price, max(price) FILTER (WHERE NOT isnan(price)) AS max_price "
    "FROM car_listings GROUP BY id HAVING count(*) > 1) a JOIN (SELECT id, count(*) AS n_distinct_rows FROM "
    "(SELECT DISTINCT * FROM car_listings) GROUP BY id) b USING (id)")

DISTINCT_LISTINGS_SQL = "SELECT DISTINCT * FROM car_listings"

_FEATURED_NAMES = ([c for c in PREPARED if c not in ("publication_date", "equipment")] + list(DATE_FEATURES)
                   + [t.flag for t in DEFAULT_TERMS])

CONFIG_VALIDATION_SQL = (
    "SELECT column_name, role, column_name IN (SELECT column_name FROM (DESCRIBE car_listings)) AS present_raw, "
    "column_name IN ('" + "', '".join(_FEATURED_NAMES) + "') AS present_featured FROM column_roles")

_STAGED = (f"WITH p AS ({prepared_select()}), s AS (SELECT 'prepared' AS stage, * FROM p UNION ALL "
           f"SELECT 'kept' AS stage, * FROM p WHERE {complete_pred()}) ")


def _profile_part(c: str) -> str:
    if c in NUMERIC_RAW:
        v = strict_double(q(c))
        stats = f"count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max"
    else:
        stats = ("CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, "
                 "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max")
    return (f"SELECT stage, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {q(c)} IS NULL) "
            f"AS null_count, count(DISTINCT {q(c)}) + CASE WHEN count(*) FILTER (WHERE {q(c)} IS NULL) > 0 THEN 1 "
            f"ELSE 0 END AS distinct_count, {stats} FROM s GROUP BY stage")


LISTING_PROFILE_SQL = _STAGED + " UNION ALL ".join(_profile_part(c) for c in PREPARED)

PREPARED_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({q(c)} AS VARCHAR) AS value, count(*) AS n_rows "
    f"FROM ({prepared_select()}) GROUP BY {q(c)}" for c in PREPARED)


# Peer groups smaller than this are not judged.
MIN_PEERS = 5

# A price further than this many robust standard deviations from its peers'
# median is an outlier (1.4826 x MAD estimates the standard deviation).
OUTLIER_Z = 5.0


def price_outlier_report(spark: SparkSession, tables_dir: str, min_peers: int = MIN_PEERS,
                         z: float = OUTLIER_Z) -> DataFrame:
    """Kept listings whose asking price is far from their (brand, model, year) peers.

    Peer medians and median absolute deviations come from quantile sketches
    aggregated per group (partial per task, so a large group costs no skew).
    A listing is reported when its group has at least ``min_peers`` rows and
    its robust z-score exceeds ``z``; a zero deviation reports any price that
    differs from the median.
    """
    from tabprep.plans.analytics import QUANTILE_ACCURACY

    cfg = config_for(spark, tables_dir)
    raw = listings(spark, tables_dir).select(*RAW_COLUMNS)
    k = stages.keep_complete(stages.prepare_stage(raw, cfg, carry=["id"]), carry=["id"])
    k = k.select("id", "brand", "model", "year", "price")
    peers = ["brand", "model", "year"]
    med = k.groupBy(*peers).agg(F.count(F.lit(1)).alias("n_peers"),
                                F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("peer_median"))
    with_med = k.join(med.filter(F.col("n_peers") >= min_peers), peers)
    mad = with_med.groupBy(*peers).agg(
        F.percentile_approx(F.abs(F.col("price") - F.col("peer_median")), 0.5, QUANTILE_ACCURACY).alias("peer_mad"))
    scored = with_med.join(mad, peers).withColumn(
        "robust_z", F.when(F.col("peer_mad") > 0,
                           F.abs(F.col("price") - F.col("peer_median")) / (F.lit(1.4826) * F.col("peer_mad"))))
    out = scored.filter(F.coalesce(F.col("robust_z") > z, F.col("price") != F.col("peer_median")))
    return out.select("id", "brand", "model", "year", "price", "n_peers", "peer_median", "peer_mad", "robust_z")

# Columns after the scrape time that break ties between differing rows.
_TIE_BREAK = [c for c in RAW_COLUMNS if c != "id"] + ["batch_id"]

LATEST_LISTINGS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, "
    + ", ".join(f"{q(c)} DESC NULLS LAST" for c in _TIE_BREAK) + ") AS rn FROM car_listings) WHERE rn = 1")

FIRST_SCRAPES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at ASC, "
    + ", ".join(f"{q(c)} ASC NULLS FIRST" for c in _TIE_BREAK) + ") AS rn FROM car_listings) WHERE rn = 1")
