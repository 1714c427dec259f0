"""Helpers that spell repeated column lists in the reference SQL of the jobs.

The reference SQL (DuckDB dialect) states what a job must return, for tests
that run it over the same tables.  These helpers only expand per-column
repetition; each job's SQL stays a top-level constant beside its code.
"""

from __future__ import annotations

from tabprep.config import DEFAULT_CATEGORICAL, DEFAULT_TERMS, RAW_COLUMNS

STRING_RAW = [c for c in RAW_COLUMNS if c not in ("id", "door_count", "fiscal_power", "price", "year")]
PREPARED = [c for c in RAW_COLUMNS if c not in ("id", "title", "creator", "source", "image_folder")]
STRING_PREPARED = [c for c in PREPARED if c in STRING_RAW]
NUMERIC_RAW = ["door_count", "fiscal_power", "mileage", "price", "year"]
CATEGORICAL = list(DEFAULT_CATEGORICAL)


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def clean(c: str) -> str:
    """Sentinel rule for one string column."""
    return f"CASE WHEN contains(lower({q(c)}), lower('\\\"nan\\\"')) THEN NULL ELSE {q(c)} END"


def prepared_select(carry: tuple[str, ...] = ()) -> str:
    cols = [q(c) for c in carry] + [f"{clean(c)} AS {q(c)}" if c in STRING_RAW else q(c) for c in PREPARED]
    return "SELECT " + ", ".join(cols) + " FROM car_listings"


def complete_pred(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    parts = [f"{a}{q(c)} IS NOT NULL" for c in PREPARED] + [f"NOT isnan({a}price)"]
    return " AND ".join(parts)


def strict_double(expr: str) -> str:
    t = f"trim(CAST({expr} AS VARCHAR))"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match(lower({t}), '[+-]?infinity|nan') THEN CAST({t} AS DOUBLE) END")


def parsed(expr: str = "publication_date") -> str:
    """The strict dd/MM/yyyy HH:mm parse as a naive UTC timestamp."""
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]') "
            f"THEN try_strptime({expr}, '%d/%m/%Y %H:%M') END")


def date_feature_cols(ts: str, as_of: str = "2026-01-01") -> str:
    return (f"CAST(year({ts}) AS INTEGER) AS publication_Year, CAST(month({ts}) AS INTEGER) AS publication_Month, "
            f"CAST(day({ts}) AS INTEGER) AS publication_Day, CAST(dayofweek({ts}) + 1 AS INTEGER) AS publication_Weekday, "
            f"CAST(CASE WHEN {ts} IS NULL THEN NULL WHEN dayofweek({ts}) + 1 IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS Is_Weekend, "
            f"CAST(date_diff('day', CAST({ts} AS DATE), DATE '{as_of}') AS INTEGER) AS Days_since_posted")


def flag_cols(text: str = "equipment", english: bool = True) -> str:
    out = []
    for t in DEFAULT_TERMS:
        kw = t.keyword.replace("'", "''")
        name = t.flag if english else t.slug
        out.append(f"coalesce(contains(lower({text}), lower('{kw}')), false) AS {q(name)}")
    return ", ".join(out)


def featured_select(as_of: str = "2026-01-01", carry: tuple[str, ...] = ()) -> str:
    base = [q(c) for c in carry] + [q(c) for c in PREPARED if c not in ("publication_date", "equipment")]
    return (f"SELECT {', '.join(base)}, {date_feature_cols('__ts', as_of)}, {flag_cols()} "
            f"FROM (SELECT *, {parsed()} AS __ts FROM ({prepared_select(carry)}) p "
            f"WHERE {complete_pred()}) k")
