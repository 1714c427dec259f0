"""Judging asking prices: comparable listings, and the last price asked before a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import RAW_COLUMNS
from tabprep.functions.columns import qcol
from tabprep.functions.dates import utc_date
from tabprep.functions.mileage import mileage_km
from tabprep.operators.cleaning import latest_per_key, nullify_sentinel
from tabprep.operators.listing_history import listing_history, tied_rows
from tabprep.operators.listing_state import FIELDS
from tabprep.operators.nearest_peers import nearest_peers
from tabprep.plans import stages
from tabprep.plans.history import LISTING_HISTORY_SQL
from tabprep.plans.listing_jobs import LISTING_MILEAGES_SQL, config_for, listings
from tabprep.plans.sqlgen import PREPARED, clean, complete_pred, date_feature_cols, flag_cols, parsed, q
from tabprep.session import Scratch, work_dir
from tabprep.sources.outputs import replace_table
from tabprep.tables import read_table


def comparable_listings(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """For each listing, the most similar priced ones of its brand and model, nearest first.

    Uses the latest scrape of each listing.  Listings whose latest scrape is
    ambiguous or lacks brand, model, year or readable kilometres are left out.
    """
    scraped = listings(spark, tables_dir)
    columns = ["id", "scraped_at", "brand", "model", "year", "mileage", "price"]
    latest = latest_per_key(scraped.select(*columns), "id", "scraped_at").join(
        tied_rows(scraped, "id", "scraped_at"), ["id", "scraped_at"], "left_anti")
    make = F.struct(*[F.lower(F.trim(c)).alias(c) for c in ("brand", "model")])
    cars = nullify_sentinel(latest).filter("brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL").select(
        "id", make.alias("make"), "year", mileage_km(F.col("mileage")).alias("km"), F.nanvl("price", F.lit(None)).alias("price"))
    # Comparing with infinity also drops NULL and, as the greatest value, NaN.
    cars = cars.filter(F.abs("km") < F.lit(float("inf")))
    return nearest_peers(cars, Scratch(spark, "comparable_listings"), count).select(
        "id", "rank", F.col("peer_id").alias("comparable_id"), "year_gap", "km_gap", F.col("peer_price").alias("comparable_price"))


def known_at_sale(scraped: DataFrame, revisions: DataFrame, scratch: Scratch) -> DataFrame:
    """Each sold listing as it stood when first sold: ``id``, ``sold_at`` and the other raw columns.

    Price, mileage, condition and equipment are the ones that held at the sale;
    everything else comes from the latest scrape up to then.  Later scrapes and
    revisions change nothing.
    """
    sold = listing_history(scraped, revisions, scratch).filter("status = 'sold'")
    first = scratch.keep(sold.groupBy("id").agg(F.min(F.struct(F.col("valid_from").alias("sold_at"), *FIELDS)).alias("sale"))
                         .select("id", "sale.*"))
    rest = [c for c in RAW_COLUMNS if c != "id" and c not in FIELDS]
    seen = scraped.select("id", "scraped_at", *rest).join(first.select("id", "sold_at"), "id").filter("scraped_at <= sold_at")
    seen = latest_per_key(seen.drop("sold_at"), "id", "scraped_at").drop("scraped_at")
    return first.join(seen, "id").select("id", "sold_at", *[qcol(c) for c in RAW_COLUMNS if c != "id"])


def sold_price_training_set(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Featured rows of sold listings with the last price asked as label; written as a table.

    Only what was known at the sale is used, and ages count up to the day of the
    sale (UTC).  Incomplete rows are dropped.
    """
    cfg = config_for(spark, tables_dir)
    carry = ["id", "sold_at"]
    sold = known_at_sale(listings(spark, tables_dir), read_table(spark, tables_dir, "listing_revisions"),
                         Scratch(spark, "sold_price_training_set"))
    rows = stages.feature_stage(stages.prepare_stage(sold, cfg, carry), cfg, carry, as_of=utc_date(F.col("sold_at")))
    return replace_table(rows, output_path or work_dir(spark, "sold_price_training_table"))


# ---------------------------------------------------------------- reference SQL

COMPARABLE_LISTINGS_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM car_listings), r AS (SELECT *, count(*) OVER (PARTITION BY id, scraped_at) AS n, "
    "rank() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS age FROM s), "
    f"k AS (SELECT DISTINCT mileage, km FROM ({LISTING_MILEAGES_SQL})), "
    f"c AS (SELECT id, lower(trim({clean('brand')})) AS brand, lower(trim({clean('model')})) AS model, year, km, price "
    "FROM r JOIN k ON r.mileage = k.mileage WHERE age = 1 AND n = 1), "
    "u AS (SELECT * FROM c WHERE brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND km IS NOT NULL AND "
    "isfinite(km)), p AS (SELECT a.id, b.id AS comparable_id, abs(a.year - b.year) AS year_gap, abs(a.km - b.km) AS km_gap, "
    "b.price AS comparable_price FROM u a JOIN u b ON a.brand = b.brand AND a.model = b.model AND a.id <> b.id "
    "WHERE b.price IS NOT NULL AND NOT isnan(b.price)) SELECT id, CAST(row_number() OVER o AS INTEGER) AS rank, "
    "comparable_id, year_gap, km_gap, comparable_price FROM p WINDOW o AS (PARTITION BY id ORDER BY year_gap, km_gap, "
    "comparable_id) QUALIFY rank <= 5")

_SOLD = ("SELECT *, min(valid_from) OVER (PARTITION BY id) AS sold_at FROM "
         f"({LISTING_HISTORY_SQL}) WHERE status = 'sold' QUALIFY valid_from = sold_at")

_KNOWN_AT_SALE = ("SELECT " + ", ".join(f"{'f' if c in FIELDS else 'l'}.{q(c)} AS {q(c)}" for c in ("id", *PREPARED))
                  + f", f.sold_at AS sold_at FROM ({_SOLD}) f JOIN (SELECT DISTINCT * FROM car_listings) l ON l.id = f.id AND "
                  "l.scraped_at <= f.sold_at QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY l.scraped_at DESC) = 1")

SOLD_PRICES_SQL = (
    f"SELECT id, sold_at, {', '.join(q(c) for c in PREPARED if c not in ('publication_date', 'equipment'))}, "
    + date_feature_cols("__ts").replace("DATE '2026-01-01'", "CAST(timezone('UTC', sold_at) AS DATE)")
    + f", {flag_cols()} FROM (SELECT *, {parsed()} AS __ts FROM (SELECT id, sold_at, "
    + ", ".join(f"{clean(c)} AS {q(c)}" if c not in ("door_count", "fiscal_power", "price", "year") else q(c) for c in PREPARED)
    + f" FROM ({_KNOWN_AT_SALE})) WHERE {complete_pred()})")
