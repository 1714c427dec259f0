"""Listing history: revisions, sales, reposts, re-scrape changes, current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.config import RAW_COLUMNS
from tabprep.operators import listing_state
from tabprep.operators.cleaning import nullify_sentinel
from tabprep.operators.components import connected_components
from tabprep.operators.listing_history import listing_history as states_over_time
from tabprep.operators.listing_history import tied_rows
from tabprep.operators.sequences import consecutive_pairs
from tabprep.plans.sqlgen import clean
from tabprep.session import Scratch, work_dir
from tabprep.sources.outputs import append_rows, fold_files, replace_table
from tabprep.tables import read_table

# Seconds in a day, for whole-day durations.
DAY_MICROS = 86_400_000_000


def _listings(spark, d):
    return read_table(spark, d, "car_listings")


def _revisions(spark, d):
    return read_table(spark, d, "listing_revisions")


def revision_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: count, first and last time, and range of valid price changes."""
    r = _revisions(spark, tables_dir).distinct()
    r = r.filter(F.col("change").isin("price", "relist") & F.col("price").isNotNull() & ~F.isnan("price"))
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_changes"), F.min("revised_at").alias("first_at"), F.max("revised_at").alias("last_at"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from a listing's first scrape to its first sale at or after it."""
    first = _listings(spark, tables_dir).groupBy("id").agg(F.min("scraped_at").alias("first_seen"))
    sold = _revisions(spark, tables_dir).filter(F.col("change") == "sold").select("id", "revised_at")
    after = sold.join(first, "id").filter(F.col("revised_at") >= F.col("first_seen"))
    out = after.groupBy("id", "first_seen").agg(F.min("revised_at").alias("sold_at"))
    days = F.floor((F.unix_micros("sold_at") - F.unix_micros("first_seen")) / F.lit(DAY_MICROS)).cast("bigint")
    return out.select("id", "first_seen", "sold_at", days.alias("days"))


def sale_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand and number of days after which some listing was sold, the share of listings still unsold.

    Listings not sold yet count as long as they were watched: from their first
    scrape to the last time in both tables.  Listings without a brand, or with
    several, are left out.
    """
    brands = nullify_sentinel(_listings(spark, tables_dir).select("id", "scraped_at", "brand"))
    seen = brands.groupBy("id").agg(F.min("brand").alias("brand"), F.max("brand").alias("other"), F.min("scraped_at").alias("first_seen"))
    seen = seen.filter("brand = other").drop("other")
    last = _listings(spark, tables_dir).select(F.col("scraped_at").alias("at")).unionByName(
        _revisions(spark, tables_dir).select(F.col("revised_at").alias("at"))).agg(F.max(F.unix_micros("at"))).first()[0]
    watched = F.floor((F.lit(last) - F.unix_micros("first_seen")) / F.lit(DAY_MICROS)).cast("bigint")
    times = seen.join(days_on_market(spark, tables_dir).select("id", F.col("days").alias("sold_after")), "id", "left")
    counts = times.groupBy("brand", F.coalesce("sold_after", watched).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("sold_after").alias("n_sold"))
    # The windows hold one row per brand and day.
    at_least, up_to = Window.partitionBy("brand").orderBy(F.desc("days")), Window.partitionBy("brand").orderBy("days")
    curve = counts.withColumn("n_at_risk", F.sum("n").over(at_least))
    share = F.product(1 - F.col("n_sold") / F.col("n_at_risk")).over(up_to)
    return curve.withColumn("share_unsold", share).filter("n_sold > 0").select("brand", "days", "n_at_risk", "n_sold", "share_unsold")


def orphan_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision ids never scraped, with their distinct revisions and time span."""
    ids = _listings(spark, tables_dir).select("id").distinct()
    r = _revisions(spark, tables_dir).join(ids, "id", "left_anti").distinct()
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("n_revisions"), F.min("revised_at").alias("first_at"),
                               F.max("revised_at").alias("last_at"))


def rescrape_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: consecutive scrape pairs of one listing and how many changed.

    Ids whose differing rows share a scrape time have no defined order and are
    left out.  NULL equals NULL and NaN equals NaN.  Consecutive pairs come
    from ``consecutive_pairs``, which never gathers one listing in one task.
    """
    rows = _listings(spark, tables_dir)
    compared = [c for c in rows.columns if c not in ("id", "batch_id", "scraped_at")]
    pairs = consecutive_pairs(rows, "id", "scraped_at")
    # Of the ids that stay, rows of one scrape time are copies, and only the step to another time is a pair.
    changes = pairs.filter(~F.col("prev.scraped_at").eqNullSafe(F.col("cur.scraped_at"))).select(
        "cur.id", *[(~F.col("prev")[c].eqNullSafe(F.col("cur")[c])).alias(f"changed_{i}") for i, c in enumerate(compared)])
    ambiguous = tied_rows(rows, "id", "scraped_at").select("id").distinct()
    one = changes.join(ambiguous, "id", "left_anti").agg(
        F.count(F.lit(1)).alias("n_pairs"), *[F.count_if(f"changed_{i}").alias(f"n__{i}") for i in range(len(compared))])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("n_pairs"), F.col(f"n__{i}").alias("n_changed"))
               for i, c in enumerate(compared)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids grouped by shared (creator, normalised title), transitively."""
    df = _listings(spark, tables_dir)
    members = df.filter(F.col("creator").isNotNull()).select(
        F.col("id").alias("node"), F.struct("creator", F.lower(F.trim("title")).alias("title")).alias("group"))
    comps = connected_components(members, df.select(F.col("id").alias("node")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size")


# The table of current listings is rewritten as one row per listing beyond this many files.
MOST_STATE_FILES = 512


def merge_into_current(spark: SparkSession, path: str, events: DataFrame) -> DataFrame:
    """Merge event rows into the table of listing states at ``path``, one merge at a time.

    The new events are folded per id and appended, so a merge costs in proportion
    to them and not to the table.  Readers fold the table's rows in the same way,
    which makes merging the same events again, or after a stop, change nothing.
    """
    fold_files(spark, path, listing_state.merge_state, MOST_STATE_FILES)
    append_rows(listing_state.merge_state(events), path)
    return read_current_state(spark, path)


def read_current_state(spark: SparkSession, path: str) -> DataFrame:
    """One state row per id from all merges so far."""
    return listing_state.merge_state(spark.read.parquet(path))


def upsert_current_listings(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """One current row per listing: latest scrape merged with later revisions.

    Scrape and revision events are merged into the state table in one fold.
    """
    root = state_root or work_dir(spark, "current_listings")
    events = listing_state.scrape_events(_listings(spark, tables_dir)).unionByName(
        listing_state.revision_events(_revisions(spark, tables_dir)))
    return listing_state.current_view(merge_into_current(spark, root, events))


def listing_history(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every past state of each listing with the time span in which it held; written as a table."""
    states = states_over_time(_listings(spark, tables_dir), _revisions(spark, tables_dir), Scratch(spark, "listing_history"))
    return replace_table(states, output_path or work_dir(spark, "listing_history_table"))


# ---------------------------------------------------------------- reference SQL

REVISION_PRICE_HISTORY_SQL = (
    "SELECT id, count(*) AS n_changes, min(revised_at) AS first_at, max(revised_at) AS last_at, min(price) AS "
    "min_price, max(price) AS max_price FROM (SELECT DISTINCT * FROM listing_revisions) WHERE change IN "
    "('price', 'relist') AND price IS NOT NULL AND NOT isnan(price) GROUP BY id")

DAYS_ON_MARKET_SQL = (
    "SELECT f.id, f.first_seen, min(r.revised_at) AS sold_at, CAST(floor((epoch_us(min(r.revised_at)) - "
    "epoch_us(f.first_seen)) / 86400000000) AS BIGINT) AS days FROM (SELECT id, min(scraped_at) AS first_seen FROM "
    "car_listings GROUP BY id) f JOIN listing_revisions r ON r.id = f.id AND r.change = 'sold' AND "
    "r.revised_at >= f.first_seen GROUP BY f.id, f.first_seen")

SALE_TIMES_SQL = (
    f"WITH b AS (SELECT id, min(scraped_at) AS first_seen, min({clean('brand')}) AS brand FROM car_listings GROUP BY id HAVING "
    f"count(DISTINCT {clean('brand')}) = 1), t AS (SELECT brand, coalesce(s.days, CAST(floor((epoch_us(greatest((SELECT max(scraped_at) "
    "FROM car_listings), (SELECT max(revised_at) FROM listing_revisions))) - epoch_us(b.first_seen)) / 86400000000) AS BIGINT)) AS days, "
    f"s.days IS NOT NULL AS sold FROM b LEFT JOIN ({DAYS_ON_MARKET_SQL}) s ON s.id = b.id), d AS (SELECT brand, days, count(*) FILTER "
    "(WHERE sold) AS n_sold FROM t GROUP BY ALL HAVING n_sold > 0), r AS (SELECT *, (SELECT count(*) FROM t WHERE t.brand = d.brand AND "
    "t.days >= d.days) AS n_at_risk FROM d) SELECT brand, days, n_at_risk, n_sold, product(1 - n_sold / n_at_risk) OVER (PARTITION BY "
    "brand ORDER BY days) AS share_unsold FROM r")

ORPHAN_REVISIONS_SQL = (
    "SELECT id, count(*) AS n_revisions, min(revised_at) AS first_at, max(revised_at) AS last_at FROM "
    "(SELECT DISTINCT * FROM listing_revisions WHERE id NOT IN (SELECT id FROM car_listings)) GROUP BY id")

_COMPARED = [c for c in RAW_COLUMNS if c != "id"]

RESCRAPE_CHANGES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM car_listings), amb AS (SELECT id FROM d GROUP BY id, scraped_at "
    "HAVING count(*) > 1), o AS (SELECT *, " + ", ".join(
        f"lag(\"{c}\") OVER w IS DISTINCT FROM \"{c}\" AS \"ch_{c}\"" for c in _COMPARED)
    + ", lag(1) OVER w IS NOT NULL AS has_prev FROM d WHERE id NOT IN (SELECT id FROM amb) "
    "WINDOW w AS (PARTITION BY id ORDER BY scraped_at)) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_pairs, count(*) FILTER (WHERE \"ch_{c}\") AS n_changed "
        "FROM o WHERE has_prev" for c in _COMPARED))

_EVENT_ORDER = ("revised_at DESC, change DESC NULLS LAST, price DESC NULLS LAST, mileage DESC NULLS LAST, "
                "condition DESC NULLS LAST, equipment DESC NULLS LAST")


def _last(field: str, setting: str) -> str:
    return (f"(SELECT {field} FROM a WHERE a.id = b.id AND ({setting}) ORDER BY {_EVENT_ORDER} LIMIT 1)")


_SETS_STATUS = "change IN ('sold', 'relist')"
_SETS_PRICE = ("(change = 'price' AND price IS NOT NULL AND NOT isnan(price)) "
               "OR (change = 'relist' AND price IS NOT NULL)")
_SETS_MILEAGE = "change IN ('relist', 'edit') AND mileage IS NOT NULL"
_SETS_CONDITION = "change = 'edit' AND condition IS NOT NULL"
_SETS_EQUIPMENT = "change = 'edit' AND equipment IS NOT NULL"
_STATUS_OF = "CASE change WHEN 'sold' THEN 'sold' ELSE 'active' END"

CURRENT_LISTINGS_SQL = (
    "WITH b AS (SELECT id, scraped_at, price, mileage, condition, equipment FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY scraped_at DESC, price DESC NULLS LAST, mileage DESC NULLS LAST, condition DESC "
    "NULLS LAST, equipment DESC NULLS LAST) AS rn FROM car_listings) WHERE rn = 1), "
    "a AS (SELECT DISTINCT r.* FROM listing_revisions r JOIN b ON r.id = b.id AND r.revised_at > b.scraped_at) "
    "SELECT b.id, "
    f"coalesce({_last(_STATUS_OF, _SETS_STATUS)}, 'active') AS status, "
    f"CASE WHEN {_last('1', _SETS_PRICE)} IS NULL THEN b.price ELSE {_last('price', _SETS_PRICE)} END AS price, "
    f"coalesce({_last('mileage', _SETS_MILEAGE)}, b.mileage) AS mileage, "
    f"coalesce({_last('condition', _SETS_CONDITION)}, b.condition) AS condition, "
    f"coalesce({_last('equipment', _SETS_EQUIPMENT)}, b.equipment) AS equipment, "
    "coalesce((SELECT max(revised_at) FROM a WHERE a.id = b.id), b.scraped_at) AS updated_at FROM b")

_STEP_ORDER = "scraped, change NULLS FIRST, price NULLS FIRST, mileage NULLS FIRST, condition NULLS FIRST, equipment NULLS FIRST"


def _held(field: str, sets: str, value: str | None = None) -> str:
    return (f"last_value(CASE WHEN scraped OR ({sets}) THEN {{'v': {value or field}}} END IGNORE NULLS) OVER steps "
            f"AS held_{field}")


LISTING_HISTORY_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM car_listings), tied AS (SELECT id FROM s GROUP BY id, scraped_at HAVING "
    "count(*) > 1), e AS (SELECT id, scraped_at AS t, true AS scraped, NULL AS change, price, mileage, condition, "
    "equipment FROM s UNION ALL SELECT id, revised_at, false, change, price, mileage, condition, equipment FROM "
    "(SELECT DISTINCT * FROM listing_revisions)), h AS (SELECT *, bool_or(scraped) OVER steps AS listed, "
    + ", ".join([_held("status", _SETS_STATUS, _STATUS_OF), _held("price", _SETS_PRICE), _held("mileage", _SETS_MILEAGE),
                 _held("condition", _SETS_CONDITION), _held("equipment", _SETS_EQUIPMENT)])
    + ", row_number() OVER (PARTITION BY id, t ORDER BY scraped DESC, change DESC NULLS LAST, price DESC NULLS LAST, "
    "mileage DESC NULLS LAST, condition DESC NULLS LAST, equipment DESC NULLS LAST) AS from_end FROM e WHERE id NOT IN "
    f"(SELECT id FROM tied) WINDOW steps AS (PARTITION BY id ORDER BY t, {_STEP_ORDER} ROWS UNBOUNDED PRECEDING)), "
    "c AS (SELECT id, t, {'status': held_status.v, 'price': held_price.v, 'mileage': held_mileage.v, 'condition': "
    "held_condition.v, 'equipment': held_equipment.v} AS state FROM h WHERE from_end = 1 AND listed), d AS (SELECT *, "
    "row_number() OVER w = 1 OR lag(state) OVER w IS DISTINCT FROM state AS changed FROM c WINDOW w AS (PARTITION BY id "
    "ORDER BY t)) SELECT id, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to, "
    "state.status AS status, state.price AS price, state.mileage AS mileage, state.condition AS condition, "
    "state.equipment AS equipment FROM d WHERE changed")
