"""CSV export files stored as a table of physical lines.

Each scrape batch delivered as CSV is one file; the table holds one row per
physical line ``(batch_id, line_no, line)``.  Parsing stays JVM-side: fields
are split with one regular expression, and each batch's header (line 0) is
turned into column positions that every data line of the batch looks up.
Because each line is parsed on its own, a batch spread over many tasks parses
in parallel and no file is read by a single task.

Field rule: fields are comma separated; a field starting with a double quote
runs to the closing quote, a doubled quote inside standing for one quote;
other fields are taken verbatim, backslashes and inner quotes included.  Empty
fields are NULL.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import RAW_COLUMNS
from tabprep.operators.naming import resolve_names_expr

# One field after a separating comma: a quoted run (doubled quotes inside) or
# any run of non-comma characters.  Possessive quantifiers keep the regex
# linear on multi-kilobyte cells.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

BOM = "﻿"


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a line; an empty line has none."""
    return F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1))


def unquote(field: Column) -> Column:
    """The value of a raw field: quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field_value(fields: Column, position: Column) -> Column:
    """Value at a 1-based position (NULL when missing or empty)."""
    v = unquote(F.try_element_at(fields, F.when(position > 0, position)))
    return F.when(v != "", v)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Whole repeated table rows count once.

    Rows equal in (batch_id, line_no) are copies of one physical line, so the
    de-duplication keys on those two integers instead of hashing and comparing
    whole (possibly multi-kilobyte) lines.
    """
    return lines.select("batch_id", "line_no", "line").dropDuplicates(["batch_id", "line_no"])


def header_names(lines: DataFrame) -> DataFrame:
    """Per batch: the header's field values, byte order mark removed.

    Only line 0 is read (the filter reaches the Parquet scan), and its copies
    are removed, so headers never wait for a pass over the whole table.
    """
    head = lines.filter(F.col("line_no") == 0).select("batch_id", "line").dropDuplicates(["batch_id"])
    names = F.transform(split_fields(F.col("line")), lambda f: unquote(f))
    names = F.transform(names, lambda n, i: F.when(i == 0, F.regexp_replace(n, "^" + BOM, "")).otherwise(n))
    return head.select("batch_id", names.alias("names"))


def column_positions(headers: DataFrame, columns: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """Per batch, the 1-based header position of each column (case-insensitive)."""
    low = F.transform(F.col("names"), lambda n: F.lower(n))
    return headers.select("batch_id", *[F.array_position(low, F.lit(c.lower())).cast("int").alias(f"__pos_{c}")
                                        for c in columns])


def parse_lines(lines: DataFrame, columns: Iterable[str] = RAW_COLUMNS, id_column: str = "id") -> DataFrame:
    """One listing row per non-blank data line, every cell as scraped.

    Output: batch_id, line_no, then the columns in the order given; ``id`` is
    a bigint (NULL if not an integer), all other cells are strings.  Fields
    beyond the header are ignored; fields missing from short lines are NULL.
    """
    columns = list(columns)
    positions = column_positions(header_names(lines), columns)
    joined = data_lines(distinct_lines(lines)).join(positions, "batch_id")
    return cells_of(joined, columns, id_column)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their raw fields."""
    data = lines.filter((F.col("line_no") > 0) & (F.col("line") != ""))
    return data.select("batch_id", "line_no", split_fields(F.col("line")).alias("__f"))


def cells_of(joined: DataFrame, columns: Iterable[str] = RAW_COLUMNS, id_column: str = "id") -> DataFrame:
    """Typed cells of data lines joined with their batch's column positions."""
    columns = list(columns)
    # Pick each column's raw field first, then unquote in a second projection:
    # every unquote reads its field several times, and keeping the pick as its
    # own step keeps the generated code per column small.
    picked = joined.select("batch_id", "line_no", *[
        F.try_element_at(F.col("__f"), F.when(F.col(f"__pos_{c}") > 0, F.col(f"__pos_{c}"))).alias(f"__raw_{c}")
        for c in columns])
    cells = []
    for c in columns:
        v = unquote(F.col(f"__raw_{c}"))
        v = F.when(v != "", v)
        cells.append((v.try_cast("bigint") if c == id_column else v).alias(c))
    return picked.select("batch_id", "line_no", *cells)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Classify each distinct line: header, blank, repeat, short, extra or ok.

    A repeat is a line whose exact text occurs at a smaller line number (> 0)
    of the same batch; the first occurrence of each text is found with a
    partially aggregated ``min`` and joined back.  Without a header there is no
    number of fields to compare with, so such a line is ok unless blank or a repeat.
    """
    n_fields = F.size(split_fields(F.col("line"))).cast("int")
    headers = lines.filter(F.col("line_no") == 0).select("batch_id", "line").dropDuplicates(["batch_id"]).select(
        "batch_id", n_fields.alias("header_fields"))
    lines = distinct_lines(lines)
    counted = lines.select("batch_id", "line_no", "line", n_fields.alias("n_fields"))
    first = lines.filter(F.col("line_no") > 0).groupBy("batch_id", "line").agg(F.min("line_no").alias("first_no"))
    out = counted.join(headers, "batch_id", "left").join(first, ["batch_id", "line"], "left")
    status = (F.when(F.col("line_no") == 0, "header").when(F.col("line") == "", "blank")
              .when(F.col("line_no") > F.col("first_no"), "repeat")
              .when(F.col("n_fields") < F.col("header_fields"), "short")
              .when(F.col("n_fields") > F.col("header_fields"), "extra").otherwise("ok"))
    return out.select("batch_id", "line_no", "n_fields", status.alias("status"))


def resolve_headers(lines: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Per batch and header position: the name found and the resolved name.

    Headers are line 0 split on commas, byte order mark removed.  A batch
    whose headers resolve to a repeated name gets NULL resolved names.
    """
    mapping = list(mapping)
    head = distinct_lines(lines).filter(F.col("line_no") == 0)
    names = F.split(F.regexp_replace(F.col("line"), "^" + BOM, ""), ",", -1)
    resolved = head.select("batch_id", names.alias("h")).select("batch_id", "h", resolve_names_expr(F.col("h"), mapping).alias("r"))
    ok = F.size(F.array_distinct(F.col("r"))) == F.size(F.col("r"))
    rows = resolved.select("batch_id", ok.alias("ok"), F.posexplode(F.arrays_zip(F.col("h").alias("h"), F.col("r").alias("r"))))
    return rows.select(
        "batch_id", F.col("pos").cast("int").alias("position"), F.col("col.h").alias("header_name"),
        F.when(F.col("ok"), F.col("col.r")).alias("resolved_name"))
