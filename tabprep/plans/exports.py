"""Jobs over the CSV export lines and the scrape batch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import RAW_COLUMNS
from tabprep.functions.numeric import to_double
from tabprep.plans.listing_jobs import config_for
from tabprep.plans.sqlgen import strict_double
from tabprep.session import work_dir
from tabprep.sources import export_lines
from tabprep.sources.outputs import replace_table
from tabprep.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_csv_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows parsed from the CSV export lines, every cell as scraped."""
    return export_lines.parse_lines(_lines(spark, tables_dir))


def csv_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every physical line of the CSV exports before ingest."""
    return export_lines.validate_lines(_lines(spark, tables_dir))


def rename_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export header resolved to the canonical raw column names."""
    return export_lines.resolve_headers(_lines(spark, tables_dir), [(c, c) for c in RAW_COLUMNS])


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported versus delivered rows of every scrape batch."""
    batches = read_table(spark, tables_dir, "scrape_batches")
    rows = read_table(spark, tables_dir, "car_listings").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    lines = _lines(spark, tables_dir).filter((F.col("line_no") != 0) & (F.col("line") != ""))
    csv = lines.groupBy("batch_id").agg(F.countDistinct("line_no").alias("n_lines"))
    out = batches.join(rows, "batch_id", "left").join(csv, "batch_id", "left")
    actual = F.coalesce(F.when(F.col("format") == "rows", F.col("n_rows")).when(F.col("format") == "csv", F.col("n_lines")),
                        F.lit(0)).cast("bigint")
    return out.select("batch_id", "format", "status", "reported_rows", actual.alias("actual_rows"),
                      (actual - F.col("reported_rows")).alias("diff"))


WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def typed_cell(name: str) -> Column:
    """A scanned cell with the raw listing type of its column; text that does not fit gives NULL."""
    if name in ("door_count", "fiscal_power", "year"):
        text = F.trim(F.col(name))
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))
    return to_double(F.col(name)) if name == "price" else F.col(name)


def typed_rows(scanned: DataFrame, *carry: str) -> DataFrame:
    """Scanned CSV rows with the raw listing types, every row kept; ``carry`` columns follow."""
    return scanned.select(*[typed_cell(c).alias(c) for c in RAW_COLUMNS], *carry)


def cells_lost_by_typing(scanned: DataFrame) -> DataFrame:
    """Texts of number columns that typing turns into NULL, with their column and number of rows."""
    numbers = ["door_count", "fiscal_power", "price", "year"]
    cells = scanned.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), typed_cell(c).isNull().alias("lost"))
                                               for c in numbers])).alias("cell")).select("cell.*")
    return cells.filter("lost AND value != ''").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def combine_deliveries(spark: SparkSession, tables_dir: str, path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Structured listings and CSV exports as one typed raw table with the delivering batch; written.

    A second table, beside the first unless ``report_path`` says otherwise, holds
    the CSV cells that typing turned into NULL.
    """
    path = path or work_dir(spark, "combined_deliveries")
    scanned = csv_scan(spark, tables_dir)
    delivered = read_table(spark, tables_dir, "car_listings").select(*RAW_COLUMNS, "batch_id")
    replace_table(cells_lost_by_typing(scanned), report_path or f"{path}_lost_cells")
    return replace_table(delivered.unionByName(typed_rows(scanned, "batch_id")), path)


def preprocess_csv_exports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole preprocessing job on the rows of the CSV exports.

    All export rows are converted to the raw listing types with the strict rules
    (malformed numbers become NULL and so drop their row like a missing value) and
    written once; the standard job then runs on them with its own outputs.
    """
    from tabprep.plans.preprocess import OutputPaths, run_pipeline

    root = output_root or work_dir(spark, "preprocess_csv_exports")
    raw = replace_table(typed_rows(csv_scan(spark, tables_dir)), f"{root}/raw")
    return run_pipeline(spark, raw, config_for(spark, tables_dir), OutputPaths.below(root))


# ---------------------------------------------------------------- reference SQL

BATCH_RECONCILIATION_SQL = (
    "SELECT b.batch_id, b.format, b.status, b.reported_rows, CAST(coalesce(CASE b.format WHEN 'rows' THEN r.n "
    "WHEN 'csv' THEN c.n END, 0) AS BIGINT) AS actual_rows, CAST(coalesce(CASE b.format WHEN 'rows' THEN r.n "
    "WHEN 'csv' THEN c.n END, 0) AS BIGINT) - b.reported_rows AS diff FROM scrape_batches b "
    "LEFT JOIN (SELECT batch_id, count(*) AS n FROM car_listings GROUP BY batch_id) r USING (batch_id) "
    "LEFT JOIN (SELECT batch_id, count(DISTINCT line_no) AS n FROM listing_csv_lines WHERE line_no <> 0 "
    "AND line <> '' GROUP BY batch_id) c USING (batch_id)")

_FIELDS = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"

_UNQUOTE = ("list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
            "THEN replace(x[2:length(x) - 1], '\"\"', '\"') ELSE x END)")

_LINES = (
    f"WITH l AS (SELECT DISTINCT batch_id, line_no, line FROM listing_csv_lines), "
    f"f AS (SELECT batch_id, line_no, line, {_FIELDS} AS raw FROM l), "
    f"u AS (SELECT batch_id, line_no, line, {_UNQUOTE} AS v FROM f), "
    "h AS (SELECT batch_id, list_transform(v, lambda x, i: CASE WHEN i = 1 THEN regexp_replace(lower(x), '^\\x{FEFF}', '') "
    "ELSE lower(x) END) AS names FROM u WHERE line_no = 0) ")

CSV_ROWS_SQL = _LINES + "SELECT u.batch_id, u.line_no, " + ", ".join(
    (f"TRY_CAST(nullif(v[list_position(names, '{c}')], '') AS BIGINT) AS {c}" if c == "id"
     else f"nullif(v[list_position(names, '{c}')], '') AS {c}") for c in RAW_COLUMNS
) + " FROM u JOIN h USING (batch_id) WHERE u.line_no > 0 AND u.line <> ''"

LINE_STATUS_SQL = (
    f"WITH l AS (SELECT DISTINCT batch_id, line_no, line FROM listing_csv_lines), "
    f"n AS (SELECT batch_id, line_no, line, CAST(CASE WHEN line = '' THEN 0 ELSE len({_FIELDS}) END AS INTEGER) "
    "AS n_fields FROM l), hd AS (SELECT batch_id, n_fields AS header_fields FROM n WHERE line_no = 0), "
    "fr AS (SELECT batch_id, line, min(line_no) AS first_no FROM l WHERE line_no > 0 GROUP BY ALL) "
    "SELECT n.batch_id, n.line_no, n.n_fields, CASE WHEN n.line_no = 0 THEN 'header' WHEN n.line = '' THEN 'blank' "
    "WHEN n.line_no > fr.first_no THEN 'repeat' WHEN n.n_fields < hd.header_fields THEN 'short' "
    "WHEN n.n_fields > hd.header_fields THEN 'extra' ELSE 'ok' END AS status FROM n JOIN hd USING (batch_id) "
    "LEFT JOIN fr ON fr.batch_id = n.batch_id AND fr.line = n.line")

_TYPED_INT = ("CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS INTEGER) END AS {0}")

COMBINED_DELIVERIES_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)}, batch_id FROM car_listings UNION ALL SELECT " + ", ".join(
        _TYPED_INT.format(c) if c in ("door_count", "fiscal_power", "year") else f"{strict_double(c)} AS {c}" if c == "price" else c
        for c in RAW_COLUMNS) + f", batch_id FROM ({CSV_ROWS_SQL})")
