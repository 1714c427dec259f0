"""Configuration of the preprocessing job.

Column roles and equipment keywords live here, never inside operators.  A
configuration can be built from the defaults below, from a mapping (for example
a YAML file) or from two small configuration tables (``column_roles`` and
``equipment_terms``).
"""

from __future__ import annotations

import datetime as _dt
import unicodedata
from dataclasses import dataclass, replace
from typing import Any, Iterable, Mapping

from pyspark.sql import DataFrame

# Largest configuration table accepted on the driver.  Configuration tables hold
# one row per column or keyword, so anything bigger is a wrong input.
MAX_CONFIG_ROWS = 10_000

# The escaped missing-value marker written by the scraper: backslash, quote,
# "nan", backslash, quote; matched case-insensitively anywhere in a cell.
SENTINEL = '\\"nan\\"'

# Default publication date format (Spark datetime pattern).
DATE_FORMAT = "dd/MM/yyyy HH:mm"

# Weekday numbers (Sunday = 1) that count as the weekend: Friday and Saturday
# (``dayofweek >= 6``), so that encoded tables stay comparable across runs.
WEEKEND_DAYS = (6, 7)


def slugify(text: str, fold_accents: bool = True) -> str:
    """Column name for a keyword: accents folded, lower case, space / - as _."""
    if fold_accents:
        decomposed = unicodedata.normalize("NFKD", text)
        text = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    text = text.lower()
    for ch in (" ", "/", "-"):
        text = text.replace(ch, "_")
    return text


def flag_name(english_name: str) -> str:
    """Final flag column name: '/' is written as '_' so names stay SQL-safe."""
    return english_name.replace("/", "_")


@dataclass(frozen=True)
class EquipmentTerm:
    """One searched equipment label and the names of its flag column."""

    keyword: str
    slug: str
    english_name: str
    misdecoded_alias: str | None = None

    @property
    def flag(self) -> str:
        return flag_name(self.english_name)


# Equipment labels searched in the free-text equipment list, with their English
# flag names and, for the five accented labels, the names they get when UTF-8
# text is decoded as cp1252 before slugging.
DEFAULT_TERMS = (
    EquipmentTerm("Jantes aluminium", "jantes_aluminium", "Alloy_wheels"),
    EquipmentTerm("Airbags", "airbags", "Airbags"),
    EquipmentTerm("Climatisation", "climatisation", "Air_conditioning"),
    EquipmentTerm("navigation_system", "navigation_system", "Navigation_system"),
    EquipmentTerm("Toit ouvrant", "toit_ouvrant", "Sunroof"),
    EquipmentTerm("Sièges cuir", "sieges_cuir", "Leather_seats", "sia_ges_cuir"),
    EquipmentTerm("Radar de recul", "radar_de_recul", "Parking_sensors"),
    EquipmentTerm("Caméra de recul", "camera_de_recul", "Rear_camera", "cama©ra_de_recul"),
    EquipmentTerm("Vitres électriques", "vitres_electriques", "Electric_windows", "vitres_a©lectriques"),
    EquipmentTerm("ABS", "abs", "ABS"),
    EquipmentTerm("ESP", "esp", "ESP"),
    EquipmentTerm("Régulateur de vitesse", "regulateur_de_vitesse", "Cruise_control", "ra©gulateur_de_vitesse"),
    EquipmentTerm("Limiteur de vitesse", "limiteur_de_vitesse", "Speed_limiter"),
    EquipmentTerm("CD/MP3/Bluetooth", "cd_mp3_bluetooth", "CD/MP3/Bluetooth"),
    EquipmentTerm("Ordinateur de bord", "ordinateur_de_bord", "On_board_computer"),
    EquipmentTerm("Verrouillage centralisé", "verrouillage_centralise", "Central_locking", "verrouillage_centralisa©"),
)

# Default column roles of the listing table.
DEFAULT_DROP = ("creator", "source", "image_folder", "id", "title")
DEFAULT_NUMERIC = (
    "door_count", "fiscal_power", "mileage", "price", "year",
    "publication_Year", "publication_Month", "publication_Day", "Days_since_posted",
)
DEFAULT_CATEGORICAL = (
    "brand", "condition", "fuel_type", "model", "origin",
    "first_owner", "sector", "seller_city", "transmission",
)

# The 21 raw listing columns in their canonical order.
RAW_COLUMNS = (
    "id", "title", "creator", "source", "image_folder", "brand", "condition",
    "fuel_type", "model", "origin", "first_owner", "sector", "seller_city",
    "transmission", "door_count", "fiscal_power", "mileage", "price", "year",
    "publication_date", "equipment",
)

# Names of the derived date features, in output order.
DATE_FEATURES = (
    "publication_Year", "publication_Month", "publication_Day",
    "publication_Weekday", "Is_Weekend", "Days_since_posted",
)


@dataclass(frozen=True)
class PipelineConfig:
    """Everything the preprocessing stages need to know about the columns."""

    drop_columns: tuple[str, ...] = DEFAULT_DROP
    boolean_columns: tuple[str, ...] = tuple(t.flag for t in DEFAULT_TERMS)
    numeric_columns: tuple[str, ...] = DEFAULT_NUMERIC
    categorical_columns: tuple[str, ...] = DEFAULT_CATEGORICAL
    terms: tuple[EquipmentTerm, ...] = DEFAULT_TERMS
    date_column: str = "publication_date"
    equipment_column: str = "equipment"
    date_format: str = DATE_FORMAT
    weekend_days: tuple[int, ...] = WEEKEND_DAYS
    sentinel: str = SENTINEL
    # A Java regular expression that finds missing string cells in place of the sentinel.
    missing_pattern: str | None = None
    # Read mileage texts with units, blanks or ranges as kilometres.
    mileage_in_km: bool = False
    # Give the spellings of one category a common value, and fill missing cells from similar cars.
    merge_categories: bool = False
    fill_missing: bool = False
    as_of: _dt.date | None = None

    def with_as_of(self, as_of: _dt.date | str | None) -> "PipelineConfig":
        """Fix the run date once, so every feature of one run uses the same day."""
        return replace(self, as_of=resolve_as_of(as_of))

    @property
    def flag_columns(self) -> tuple[str, ...]:
        return tuple(t.flag for t in self.terms)

    @classmethod
    def from_mapping(cls, conf: Mapping[str, Any]) -> "PipelineConfig":
        """Build from a nested mapping, such as a parsed YAML configuration file.

        Recognised keys under ``preprocessing``: ``useless_columns``,
        ``equipment_types``, ``equipment_mapping`` and ``column_types`` with
        ``boolean_columns``, ``numeric_columns`` and ``categorical_columns``, and
        ``date_format``, ``weekend_days`` (Sunday is 1), ``sentinel`` or
        ``missing_pattern`` (a regular expression), ``mileage_in_km``,
        ``merge_categories``, ``fill_missing`` and ``as_of``.
        """
        pre = conf.get("preprocessing", conf)
        keywords = list(pre.get("equipment_types", [t.keyword for t in DEFAULT_TERMS]))
        mapping = dict(pre.get("equipment_mapping", {}))
        aliases = {t.slug: t.misdecoded_alias for t in DEFAULT_TERMS}
        terms = []
        for kw in keywords:
            slug = slugify(kw)
            terms.append(EquipmentTerm(kw, slug, mapping.get(slug, slug), aliases.get(slug)))
        types = pre.get("column_types", {})
        return cls(
            drop_columns=tuple(pre.get("useless_columns", DEFAULT_DROP)),
            boolean_columns=tuple(flag_name(c) for c in types.get("boolean_columns", [t.flag for t in terms])),
            numeric_columns=tuple(types.get("numeric_columns", DEFAULT_NUMERIC)),
            categorical_columns=tuple(types.get("categorical_columns", DEFAULT_CATEGORICAL)),
            terms=tuple(terms),
            date_format=pre.get("date_format", DATE_FORMAT),
            weekend_days=tuple(int(d) for d in pre.get("weekend_days", WEEKEND_DAYS)),
            sentinel=pre.get("sentinel", SENTINEL),
            missing_pattern=pre.get("missing_pattern"),
            mileage_in_km=bool(pre.get("mileage_in_km", False)),
            merge_categories=bool(pre.get("merge_categories", False)),
            fill_missing=bool(pre.get("fill_missing", False)),
            as_of=resolve_as_of(pre["as_of"]) if "as_of" in pre else None,
        )

    @classmethod
    def from_tables(cls, column_roles: DataFrame, equipment_terms: DataFrame) -> "PipelineConfig":
        """Build from the ``column_roles`` and ``equipment_terms`` tables.

        Both are configuration tables of at most a few dozen rows; they are
        read on the driver after a bound check.
        """
        roles = _collect_small(column_roles.select("column_name", "role", "position"), "column_roles")
        terms = _collect_small(
            equipment_terms.select("term_id", "keyword", "slug", "english_name", "misdecoded_alias"),
            "equipment_terms",
        )
        roles.sort(key=lambda r: r["position"])
        terms.sort(key=lambda r: r["term_id"])

        def of(role: str) -> tuple[str, ...]:
            return tuple(r["column_name"] for r in roles if r["role"] == role)

        date_cols = of("date")
        keyword_cols = of("keywords")
        return cls(
            drop_columns=of("drop"),
            boolean_columns=tuple(flag_name(c) for c in of("boolean")),
            numeric_columns=of("numeric"),
            categorical_columns=of("categorical"),
            terms=tuple(
                EquipmentTerm(t["keyword"], t["slug"] or slugify(t["keyword"]), t["english_name"], t["misdecoded_alias"])
                for t in terms
            ),
            date_column=date_cols[0] if date_cols else "publication_date",
            equipment_column=keyword_cols[0] if keyword_cols else "equipment",
        )


def _collect_small(df: DataFrame, name: str) -> list[dict]:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"configuration table {name} has more than {MAX_CONFIG_ROWS} rows")
    return [r.asDict() for r in rows]


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The run date: the given date, or today's date taken once."""
    if as_of is None:
        return _dt.date.today()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    return as_of


def default_config(as_of: _dt.date | str | None = None) -> PipelineConfig:
    """The default listing configuration, with the run date fixed."""
    return PipelineConfig().with_as_of(as_of)


def names_in(columns: Iterable[str], wanted: Iterable[str]) -> list[str]:
    """``wanted`` names present in ``columns``, compared case-sensitively."""
    have = set(columns)
    return [w for w in wanted if w in have]
