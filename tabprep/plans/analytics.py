"""Analytics over the featured and kept listings.

All jobs are grouped aggregations with map-side partial aggregation; the
approximate ones use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so a brand or city holding a
large share of the rows is combined per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.config import DEFAULT_TERMS
from tabprep.functions.columns import as_text, qcol, unpivot_pairs
from tabprep.operators.encoding import category_counts, rank_codes
from tabprep.plans.listing_jobs import config_for, featured, kept, listings, prepared
from tabprep.plans.sqlgen import CATEGORICAL, complete_pred, featured_select, prepared_select, q

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000

# Quantile probabilities reported for the asking price.
PRICE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9)

# Values held by at least this share of kept listings count as frequent.
FREQUENT_SHARE = 0.05

# Brands reported per seller city.
TOP_BRANDS = 3

# Listings scraped from this instant on (UTC) form the late period.
DRIFT_SPLIT = "2025-01-01 00:00:00"


def _flag_shares(df: DataFrame, group: list[str], terms) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(qcol(t.flag)).alias(f"t__{i}") for i, t in enumerate(terms)]
    per = df.groupBy(*[qcol(g) for g in group]).agg(*aggs)
    structs = [F.struct(F.lit(t.english_name).alias("english_name"), F.col(f"t__{i}").alias("n_true"))
               for i, t in enumerate(terms)]
    out = per.select(*[qcol(g) for g in group], "n_rows", F.explode(F.array(*structs)).alias("r"))
    share = F.when(F.col("n_rows") > 0, F.col("r.n_true") / F.col("n_rows"))
    return out.select(*[qcol(g) for g in group], "r.english_name", "n_rows", F.col("r.n_true"), share.alias("share"))


def equipment_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept listings carrying each equipment item."""
    cfg = config_for(spark, tables_dir)
    return _flag_shares(featured(spark, tables_dir), [], cfg.terms).select("english_name", "n_true", "share")


def equipment_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand, the share of its kept listings carrying each equipment item."""
    cfg = config_for(spark, tables_dir)
    return _flag_shares(featured(spark, tables_dir), ["brand"], cfg.terms)


def price_stats_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking-price count, mean, sample deviation, min and max per brand."""
    return kept(spark, tables_dir).groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def listings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept listings and mean price per publication year and month."""
    return featured(spark, tables_dir).groupBy("publication_Year", "publication_Month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"))


def weekday_posting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept listings per publication weekday with the weekend flag of that day."""
    return featured(spark, tables_dir).groupBy("publication_Weekday").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("Is_Weekend").alias("Is_Weekend"))


def price_by_equipment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking price by the number of configured equipment items carried."""
    cfg = config_for(spark, tables_dir)
    df = featured(spark, tables_dir)
    n_items = sum((qcol(t.flag).cast("int") for t in cfg.terms), F.lit(0))
    return df.groupBy(n_items.alias("n_items")).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"))


def top_brands_per_city(spark: SparkSession, tables_dir: str, k: int = TOP_BRANDS) -> DataFrame:
    """The k brands with the most distinct listings in each seller city.

    Distinct ids are counted by de-duplicating (city, brand, id) first; the
    ranking window then holds one city's brands, not its rows.
    """
    df = listings(spark, tables_dir).filter(F.col("seller_city").isNotNull() & F.col("brand").isNotNull())
    per = df.select("seller_city", "brand", "id").distinct().groupBy("seller_city", "brand").agg(
        F.count(F.lit(1)).alias("n_listings"))
    w = Window.partitionBy("seller_city").orderBy(F.desc("n_listings"), F.asc("brand"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts of every prepared column and exact NULL counts.

    Cells are unpivoted to (column_name, value as text) and one sketch runs per
    column group: a single aggregate buffer per group keeps the generated code
    small, and per-task partial sketches merge after a 16-key shuffle.
    """
    df = prepared(spark, tables_dir)
    names = list(df.columns)
    pairs = df.select(F.explode(unpivot_pairs(df, names, lambda n: as_text(df, n))).alias("p")).select("p.*")
    out = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).alias("exact_nulls"))
    return out


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and deciles of the kept asking prices from one quantile summary."""
    probs = list(PRICE_PROBABILITIES)
    one = kept(spark, tables_dir).agg(
        F.percentile_approx("price", F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY).alias("q"))
    return one.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("price")))
                      .alias("r")).select(F.col("r.p").alias("p"), F.col("r.price").alias("price"))


def approx_frequent_values(spark: SparkSession, tables_dir: str, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Categorical values held by at least ``min_share`` of the kept listings.

    Counts are exact (one partially aggregated shuffle of distinct values), so
    every reported share is exact; the window holds a column's distinct values.
    """
    cfg = config_for(spark, tables_dir)
    counts = category_counts(kept(spark, tables_dir), cfg.categorical_columns)
    # One row per categorical column.
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("__total"))
    shares = counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", (F.col("n_rows") / F.col("__total")).alias("share"))
    return shares.filter(F.col("share") >= min_share)


def approx_median_price_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and approximate median asking price per brand."""
    return kept(spark, tables_dir).groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("median_price"))


def vocabulary_drift(spark: SparkSession, tables_dir: str, split: str = DRIFT_SPLIT) -> DataFrame:
    """Category frequencies and codes before and from ``split`` (UTC), side by side.

    One pass: values are counted per (period, column, value), ranked within
    (period, column), then the two periods are laid side by side.
    """
    from tabprep.config import RAW_COLUMNS
    from tabprep.plans import stages

    cfg = config_for(spark, tables_dir)
    raw = listings(spark, tables_dir).select("scraped_at", *RAW_COLUMNS)
    p = stages.keep_complete(stages.prepare_stage(raw, cfg, carry=["scraped_at"]), carry=["scraped_at"])
    late = F.to_utc_timestamp(F.col("scraped_at"), F.current_timezone()) >= F.lit(split).cast("timestamp")
    cats = [c for c in cfg.categorical_columns if c in p.columns]
    pairs = p.select(late.alias("late"), F.explode(unpivot_pairs(p, cats, lambda n: as_text(p, n))).alias("x"))
    counts = pairs.groupBy("late", F.col("x.column_name").alias("column_name"), F.col("x.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    ranked = rank_codes(counts, group=("late", "column_name"))
    out = ranked.groupBy("column_name", "value").agg(
        F.max(F.when(~F.col("late"), F.col("n_rows"))).alias("early_rows"),
        F.max(F.when(F.col("late"), F.col("n_rows"))).alias("late_rows"),
        F.max(F.when(~F.col("late"), F.col("code"))).alias("early_code"),
        F.max(F.when(F.col("late"), F.col("code"))).alias("late_code"),
    )
    return out.select(
        "column_name", "value",
        F.coalesce("early_rows", F.lit(0)).cast("bigint").alias("early_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        "early_code", "late_code")


def unknown_equipment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment labels that no configured keyword catches, with row counts."""
    cfg = config_for(spark, tables_dir)
    text = qcol(cfg.equipment_column)
    pieces = F.transform(F.split(text, "[,|;]"), lambda p: F.lower(F.trim(p)))
    keywords = [t.keyword for t in cfg.terms]

    def unknown(p):
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | p.contains(F.lower(F.lit(kw)))
        return (p != "") & ~hit

    items = F.array_distinct(F.filter(pieces, unknown))
    df = listings(spark, tables_dir).filter(text.isNotNull()).select(F.explode(items).alias("item"))
    return df.groupBy("item").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- reference SQL

_FEATURED = featured_select()
_KEPT = f"SELECT * FROM ({prepared_select()}) WHERE {complete_pred()}"

EQUIPMENT_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{t.english_name}' AS english_name, count(*) FILTER (WHERE {q(t.flag)}) AS n_true, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {q(t.flag)}))::DOUBLE / count(*) END AS share "
    f"FROM ({_FEATURED})" for t in DEFAULT_TERMS)

EQUIPMENT_BY_BRAND_SQL = " UNION ALL ".join(
    f"SELECT brand, '{t.english_name}' AS english_name, count(*) AS n_rows, count(*) FILTER (WHERE {q(t.flag)}) "
    f"AS n_true, (count(*) FILTER (WHERE {q(t.flag)}))::DOUBLE / count(*) AS share FROM ({_FEATURED}) GROUP BY brand"
    for t in DEFAULT_TERMS)

PRICE_STATS_BY_BRAND_SQL = (f"SELECT brand, count(*) AS n_rows, avg(price) AS mean_price, stddev_samp(price) AS "
                            f"stddev_price, min(price) AS min_price, max(price) AS max_price FROM ({_KEPT}) GROUP BY brand")

LISTINGS_PER_MONTH_SQL = (f"SELECT publication_Year, publication_Month, count(*) AS n_rows, avg(price) AS mean_price "
                          f"FROM ({_FEATURED}) GROUP BY ALL")

WEEKDAY_PROFILE_SQL = (f"SELECT publication_Weekday, count(*) AS n_rows, max(Is_Weekend) AS Is_Weekend "
                       f"FROM ({_FEATURED}) GROUP BY ALL")

PRICE_BY_EQUIPMENT_COUNT_SQL = (
    "SELECT CAST(" + " + ".join(f"CAST({q(t.flag)} AS INTEGER)" for t in DEFAULT_TERMS)
    + f" AS INTEGER) AS n_items, count(*) AS n_rows, avg(price) AS mean_price FROM ({_FEATURED}) GROUP BY ALL")

TOP_BRANDS_PER_CITY_SQL = (
    "SELECT seller_city, brand, n_listings, rank FROM (SELECT seller_city, brand, count(DISTINCT id) AS n_listings, "
    "CAST(row_number() OVER (PARTITION BY seller_city ORDER BY count(DISTINCT id) DESC, brand ASC) AS INTEGER) AS rank "
    "FROM car_listings WHERE seller_city IS NOT NULL AND brand IS NOT NULL GROUP BY seller_city, brand) "
    f"WHERE rank <= {TOP_BRANDS}")

EXACT_FREQUENT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, {q(c)} AS value, count(*)::DOUBLE / sum(count(*)) OVER () AS share "
    f"FROM ({_KEPT}) GROUP BY {q(c)}) WHERE share >= {FREQUENT_SHARE}" for c in CATEGORICAL)

_DRIFT_COUNTS = " UNION ALL ".join(
    f"SELECT scraped_at >= TIMESTAMPTZ '{DRIFT_SPLIT}+00' AS late, '{c}' AS column_name, {q(c)} AS value, "
    f"count(*) AS n FROM k GROUP BY ALL" for c in CATEGORICAL)

VOCABULARY_DRIFT_SQL = (
    f"WITH k AS (SELECT * FROM ({prepared_select(('scraped_at',))}) WHERE {complete_pred()}), c AS ({_DRIFT_COUNTS}), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY late, column_name ORDER BY n DESC, value) - 1 AS DOUBLE) "
    "AS code FROM c) SELECT column_name, value, coalesce(max(n) FILTER (WHERE NOT late), 0) AS early_rows, "
    "coalesce(max(n) FILTER (WHERE late), 0) AS late_rows, max(code) FILTER (WHERE NOT late) AS early_code, "
    "max(code) FILTER (WHERE late) AS late_code FROM r GROUP BY column_name, value")

UNKNOWN_EQUIPMENT_SQL = (
    "SELECT item, count(*) AS n_rows FROM (SELECT DISTINCT rid, item FROM (SELECT rid, lower(trim(unnest("
    "regexp_split_to_array(equipment, '[,|;]')))) AS item FROM (SELECT row_number() OVER () AS rid, equipment "
    "FROM car_listings WHERE equipment IS NOT NULL)) WHERE item <> '' AND NOT ("
    + " OR ".join(f"contains(item, lower('{t.keyword}'))" for t in DEFAULT_TERMS) + ")) GROUP BY item")
