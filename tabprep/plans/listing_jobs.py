"""Jobs over a folder of listing tables, one per operator or stage.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; nothing
is collected.  Jobs that derive date ages use a pinned run date
(``DEFAULT_AS_OF``) so that repeated runs agree; set the session option
``tabprep.as_of`` (ISO date) or pass ``as_of`` to change it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import DEFAULT_TERMS, RAW_COLUMNS, PipelineConfig, resolve_as_of
from tabprep.functions.mileage import mileage_km, mileage_method
from tabprep.operators import casting, cleaning, encoding, features, naming
from tabprep.plans import stages
from tabprep.plans.sqlgen import (
    CATEGORICAL, NUMERIC_RAW, STRING_RAW, clean, complete_pred, date_feature_cols, featured_select,
    flag_cols, parsed, prepared_select, q, strict_double,
)
from tabprep.session import exists, work_dir
from tabprep.sources.outputs import replace_table
from tabprep.tables import load_config, raw_listings, read_table

DEFAULT_AS_OF = "2026-01-01"

# Columns picked by the projection job, in output order.
PREVIEW_NAMES = ("seller_city", "brand", "model", "price")

# Names dropped by the drop job: the five identifying columns, plus a wrongly
# cased and a missing name that must be ignored.
DROP_NAMES = ("id", "title", "creator", "source", "image_folder", "Brand", "not_a_column")


def run_date(spark: SparkSession, as_of=None) -> _dt.date:
    if as_of is not None:
        return resolve_as_of(as_of)
    return resolve_as_of(spark.conf.get("tabprep.as_of", DEFAULT_AS_OF))


def config_for(spark: SparkSession, tables_dir: str, as_of=None) -> PipelineConfig:
    return load_config(spark, tables_dir, run_date(spark, as_of))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_listings")


def prepared(spark: SparkSession, tables_dir: str, cfg: PipelineConfig | None = None) -> DataFrame:
    cfg = cfg or config_for(spark, tables_dir)
    return stages.prepare_stage(raw_listings(spark, tables_dir), cfg)


def kept(spark: SparkSession, tables_dir: str, cfg: PipelineConfig | None = None) -> DataFrame:
    """Prepared listings without incomplete rows (the feature stage's row filter)."""
    return stages.keep_complete(prepared(spark, tables_dir, cfg))


def featured(spark: SparkSession, tables_dir: str, as_of=None, carry=()) -> DataFrame:
    """Featured listings; ``carry`` columns (for example id or batch_id) ride in front."""
    cfg = config_for(spark, tables_dir, as_of)
    names = list(dict.fromkeys([*carry, *RAW_COLUMNS]))
    raw = listings(spark, tables_dir).select(*names)
    return stages.feature_stage(stages.prepare_stage(raw, cfg, carry), cfg, carry)


# ---------------------------------------------------------------- projections


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep seller_city, brand, model and price, in that order, every row."""
    return cleaning.select_columns(listings(spark, tables_dir), PREVIEW_NAMES)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the identifying columns; wrongly cased or unknown names are ignored."""
    return cleaning.drop_columns(listings(spark, tables_dir), DROP_NAMES)


def nullify_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listing columns with sentinel cells set to NULL."""
    return cleaning.nullify_sentinel(listings(spark, tables_dir))


def prepare_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings to the 16 prepared columns."""
    return prepared(spark, tables_dir)


def drop_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared listings without rows holding a NULL or a NaN."""
    return cleaning.drop_missing_rows(prepared(spark, tables_dir))


def feature_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared listings to the 36-column featured table."""
    return featured(spark, tables_dir)


def encode_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featured listings to the 36-column numeric table."""
    cfg = config_for(spark, tables_dir)
    return stages.encode_stage(featured(spark, tables_dir), cfg)


# ---------------------------------------------------------------- dates


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = config_for(spark, tables_dir)
    df = listings(spark, tables_dir).select("id", cfg.date_column)
    return features.parse_timestamp(df, cfg.date_column, cfg.date_format, output="published_at")


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, the publication date text and the instant it names (UTC), NULL if malformed."""
    return _parsed(spark, tables_dir)


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id with publication year, month, day and weekday (Sunday 1)."""
    out = features.calendar_parts(_parsed(spark, tables_dir), "published_at")
    return out.select("id", "publication_Year", "publication_Month", "publication_Day", "publication_Weekday")


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id with Is_Weekend for the configured weekend (Friday and Saturday)."""
    cfg = config_for(spark, tables_dir)
    out = features.weekend_flag(_parsed(spark, tables_dir), "published_at", cfg.weekend_days)
    return out.select("id", "Is_Weekend")


def days_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id with the publication age in calendar days at the run date."""
    out = features.days_since(_parsed(spark, tables_dir), "published_at", run_date(spark))
    return out.select("id", "Days_since_posted")


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, the date text and its six features in one projection."""
    cfg = config_for(spark, tables_dir)
    df = listings(spark, tables_dir).select("id", cfg.date_column)
    return features.date_features(df, cfg.date_column, cfg.date_format, cfg.weekend_days, cfg.as_of)


# ---------------------------------------------------------------- keywords and casts


def _flags(spark: SparkSession, tables_dir: str, cfg: PipelineConfig) -> DataFrame:
    df = listings(spark, tables_dir).select("id", cfg.equipment_column)
    return features.keyword_flags(df, cfg.terms, cfg.equipment_column, keep_source=False)


def keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and one boolean per configured keyword, named by its slug."""
    return _flags(spark, tables_dir, config_for(spark, tables_dir))


def flags_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword flags as 0/1 integers."""
    cfg = config_for(spark, tables_dir)
    return casting.flags_to_int(_flags(spark, tables_dir, cfg), [t.slug for t in cfg.terms])


def cast_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and the five raw numeric columns as double; malformed text is NULL."""
    names = ["door_count", "fiscal_power", "mileage", "price", "year"]
    df = listings(spark, tables_dir).select("id", *names)
    return casting.cast_to_double(df, names)


def mileage_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, the mileage text, the kilometres it states and how they were read."""
    cfg = config_for(spark, tables_dir)
    text = F.col("mileage")
    return listings(spark, tables_dir).select(
        "id", "mileage", mileage_km(text, cfg.sentinel).alias("km"), mileage_method(text, cfg.sentinel).alias("method"))


def rename_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword flags renamed from slugs to English names by the ordered mapping."""
    cfg = config_for(spark, tables_dir)
    return naming.rename_exact(_flags(spark, tables_dir, cfg), [(t.slug, t.flag) for t in cfg.terms])


def repair_flag_names(df: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Flags arriving under mis-decoded names get their English names back."""
    return naming.repair_column_names(df, cfg.terms)


# ---------------------------------------------------------------- encoding


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine categorical values of featured listings and their rank codes."""
    cfg = config_for(spark, tables_dir)
    cats = list(cfg.categorical_columns)
    df = featured(spark, tables_dir).select(*cats)
    return encoding.label_encode(df, cats, suffix="_code")


def category_vocabulary(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit and save the dictionary of all categorical columns; returns the saved table."""
    cfg = config_for(spark, tables_dir)
    vocab = encoding.fit_vocabulary(featured(spark, tables_dir), cfg.categorical_columns)
    return replace_table(vocab, path or work_dir(spark, "category_vocabulary"))


def vocabulary_version(store: str, name: str) -> str:
    """Where a store of vocabularies keeps one version: a Parquet folder of its own."""
    return f"{store.rstrip('/')}/version={name}"


def vocabulary_versioning(spark: SparkSession, tables_dir: str, store: str | None = None, split: str = "2025-01-01") -> DataFrame:
    """Code changes between the vocabulary of listings scraped before ``split`` (UTC) and one refitted on all.

    Each fit is saved as a version that is never rewritten; the comparison reads
    both as stored.  A version that the store already holds is not fitted again.
    """
    cfg, store = config_for(spark, tables_dir), store or work_dir(spark, "vocabularies")
    rows = featured(spark, tables_dir, carry=["scraped_at"])
    fits = {f"before-{split}": rows.filter(F.col("scraped_at") < F.lit(f"{split} 00:00:00+00:00").cast("timestamp")), "all": rows}
    for name, fitted_on in fits.items():
        if not exists(spark, vocabulary_version(store, name)):
            replace_table(encoding.fit_vocabulary(fitted_on, cfg.categorical_columns), vocabulary_version(store, name))
    return encoding.compare_vocabularies(*[spark.read.parquet(vocabulary_version(store, name)) for name in fits])


def apply_saved_vocabulary(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode the condition of edited listings with the saved dictionary.

    NULL (after sentinel cleaning) and unseen values get the reserved code, one
    past the largest.  The dictionary is read from ``vocabulary_path`` or fitted
    and saved first.
    """
    if vocabulary_path and exists(spark, vocabulary_path):
        vocab = spark.read.parquet(vocabulary_path)
    else:
        vocab = category_vocabulary(spark, tables_dir, vocabulary_path)
    vocab = vocab.filter(F.col("column_name") == "condition")
    edits = read_table(spark, tables_dir, "listing_revisions").filter(F.col("change") == "edit")
    edits = cleaning.nullify_sentinel(edits.select("id", "revised_at", "condition"))
    return encoding.apply_vocabulary(edits, ["condition"], vocab)


# ---------------------------------------------------------------- reference SQL
# What the jobs return, in DuckDB SQL over the same tables; the tests run it.

SELECTED_COLUMNS_SQL = "SELECT seller_city, brand, model, price FROM car_listings"

DROPPED_COLUMNS_SQL = "SELECT * EXCLUDE (id, title, creator, source, image_folder) FROM car_listings"

SENTINEL_NULLED_SQL = "SELECT " + ", ".join(
    f"{clean(c)} AS {q(c)}" if c in STRING_RAW else q(c) for c in [*RAW_COLUMNS, "batch_id", "scraped_at"]
) + " FROM car_listings"

PREPARED_LISTINGS_SQL = prepared_select()

COMPLETE_LISTINGS_SQL = f"SELECT * FROM ({prepared_select()}) p WHERE {complete_pred()}"

FEATURED_LISTINGS_SQL = featured_select()

PARSED_DATES_SQL = f"SELECT id, publication_date, {parsed()} AS published_at FROM car_listings"

_DATE_PARTS = f"SELECT id, publication_date, {date_feature_cols(parsed())} FROM car_listings"

CALENDAR_PARTS_SQL = ("SELECT id, publication_Year, publication_Month, publication_Day, publication_Weekday "
                      f"FROM ({_DATE_PARTS})")

WEEKEND_FLAGS_SQL = f"SELECT id, Is_Weekend FROM ({_DATE_PARTS})"

LISTING_AGES_SQL = f"SELECT id, Days_since_posted FROM ({_DATE_PARTS})"

DATE_FEATURES_SQL = _DATE_PARTS

KEYWORD_FLAGS_SQL = f"SELECT id, {flag_cols(english=False)} FROM car_listings"

FLAGS_AS_INT_SQL = ("SELECT id, " + ", ".join(f"CAST({q(t.slug)} AS INTEGER) AS {q(t.slug)}" for t in DEFAULT_TERMS)
                    + f" FROM ({KEYWORD_FLAGS_SQL})")

NUMERIC_AS_DOUBLE_SQL = ("SELECT id, " + ", ".join(f"{strict_double(q(c))} AS {q(c)}" for c in NUMERIC_RAW)
                         + " FROM car_listings")

ENGLISH_FLAGS_SQL = f"SELECT id, {flag_cols(english=True)} FROM car_listings"

_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {q(c)} AS value, count(*) AS n_rows FROM featured GROUP BY {q(c)}"
    for c in CATEGORICAL)

_VOCAB = ("SELECT column_name, value, n_rows, CAST(row_number() OVER (PARTITION BY column_name "
          "ORDER BY n_rows DESC, value ASC) - 1 AS DOUBLE) AS code FROM counts")

CATEGORY_VOCABULARY_SQL = f"WITH featured AS ({featured_select()}), counts AS ({_COUNTS}) {_VOCAB}"

LABEL_CODES_SQL = (
    f"WITH featured AS ({featured_select()}), counts AS ({_COUNTS}), vocab AS ({_VOCAB}) SELECT "
    + ", ".join(f"f.{q(c)}" for c in CATEGORICAL) + ", "
    + ", ".join(f"(SELECT code FROM vocab v WHERE v.column_name = '{c}' AND v.value = f.{q(c)}) AS {q(c + '_code')}"
                for c in CATEGORICAL)
    + " FROM featured f")

SAVED_VOCABULARY_CODES_SQL = (
    f"WITH featured AS ({featured_select()}), counts AS ({_COUNTS}), vocab AS ({_VOCAB}), "
    f"edits AS (SELECT id, revised_at, {clean('condition')} AS condition FROM listing_revisions "
    "WHERE change = 'edit') SELECT e.id, e.revised_at, e.condition, coalesce(v.code, (SELECT CAST(count(*) AS DOUBLE) "
    "FROM vocab WHERE column_name = 'condition')) AS condition_code FROM edits e "
    "LEFT JOIN vocab v ON v.column_name = 'condition' AND v.value = e.condition")

_FLAG_INTS = ", ".join(f"CAST({q(t.flag)} AS INTEGER) AS {q(t.flag)}" for t in DEFAULT_TERMS)
_DOUBLES = ", ".join(f"{strict_double(q(c))} AS {q(c)}" for c in
                     [*NUMERIC_RAW, "publication_Year", "publication_Month", "publication_Day"])

ENCODED_LISTINGS_SQL = (
    f"WITH featured AS ({featured_select()}), counts AS ({_COUNTS}), vocab AS ({_VOCAB}) SELECT {_DOUBLES}, "
    "publication_Weekday, Is_Weekend, CAST(Days_since_posted AS DOUBLE) AS Days_since_posted, "
    f"{_FLAG_INTS}, "
    + ", ".join(f"(SELECT code FROM vocab v WHERE v.column_name = '{c}' AND v.value = f.{q(c)}) AS {q(c)}"
                for c in CATEGORICAL)
    + " FROM featured f")

_EARLY_VOCABULARY_SQL = CATEGORY_VOCABULARY_SQL.replace(
    "FROM car_listings", "FROM (SELECT * FROM car_listings WHERE scraped_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')")

VOCABULARY_CHANGES_SQL = (
    "SELECT column_name, value, o.code AS old_code, v.code AS new_code, v.n_rows AS n_rows, CASE WHEN o.code IS NULL THEN "
    "'added' WHEN v.code IS NULL THEN 'removed' WHEN o.code <> v.code THEN 'moved' ELSE 'same' END AS change FROM "
    f"({_EARLY_VOCABULARY_SQL}) o FULL JOIN ({CATEGORY_VOCABULARY_SQL}) v USING (column_name, value)")

_BLANK = "[ \u00a0\u202f]"
_AMOUNT = f"([0-9]{{1,3}}({_BLANK}[0-9]{{3}})+|[0-9]+)({_BLANK}*[kK][mM])?"

LISTING_MILEAGES_SQL = (
    "SELECT id, mileage, CASE WHEN method = 'number' THEN number WHEN method IN ('cleaned', 'range') THEN "
    "list_avg(list_transform(string_split(mileage, '-'), lambda part: CAST(regexp_replace(part, "
    f"'{_BLANK}|[kK][mM]', '', 'g') AS DOUBLE))) END AS km, method FROM (SELECT *, CASE WHEN ({clean('mileage')}) IS NULL OR "
    f"regexp_full_match(mileage, '{_BLANK}*') THEN 'missing' WHEN number IS NOT NULL "
    f"THEN 'number' WHEN regexp_full_match(mileage, '{_BLANK}*{_AMOUNT}{_BLANK}*') THEN 'cleaned' WHEN "
    f"regexp_full_match(mileage, '{_BLANK}*{_AMOUNT}{_BLANK}*-{_BLANK}*{_AMOUNT}{_BLANK}*') THEN 'range' ELSE 'unreadable' END "
    f"AS method FROM (SELECT id, mileage, {strict_double('mileage')} AS number FROM car_listings))")
