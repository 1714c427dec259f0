"""Date parsing and time-zone-safe date helpers.

``parse_date_text`` reads the text in the session time zone, so the calendar
fields Spark extracts from it (year, month, weekday, date) are the ones written,
whatever the session zone.  ``parse_utc_text`` gives the instant that the text
names in UTC.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern letters that stand for fixed-width numbers when repeated.
_NUMERIC_LETTERS = set("yMdHhms")


def pattern_shape(fmt: str) -> str | None:
    """A regular expression for the exact text shape of a numeric pattern.

    Each run of a numeric pattern letter becomes that many digits and every
    other character stands for itself, so ``dd/MM/yyyy HH:mm`` accepts exactly
    two digits, '/', two digits, '/', four digits, a blank, two digits, ':'
    and two digits.  Patterns with month names, quotes or other letters give
    None (no shape check).
    """
    out = []
    for run in re.findall(r"(([A-Za-z])\2*|[^A-Za-z])", fmt):
        text = run[0]
        if text[0].isalpha():
            if text[0] not in _NUMERIC_LETTERS or (text[0] == "M" and len(text) > 2):
                return None
            out.append(r"\d{%d}" % len(text))
        elif text == "'":
            return None
        else:
            out.append(re.escape(text))
    return "^" + "".join(out) + "$"


def _shaped(c: Column, fmt: str) -> Column:
    """The text if it has the pattern's shape.

    The test stands inside the parser's argument: around the parser, it would
    have Spark parse a text again for each part of the date.
    """
    shape = pattern_shape(fmt)
    return c if shape is None else F.when(c.rlike(shape), c)


def parse_date_text(c: Column, fmt: str) -> Column:
    """Strict parse with a Spark datetime pattern; anything else gives NULL.

    For numeric patterns the text must also have the pattern's exact shape,
    so the rule holds even in a session that uses the lenient legacy parser.
    """
    return F.try_to_timestamp(_shaped(c, fmt), F.lit(fmt))


def parse_utc_text(c: Column, fmt: str) -> Column:
    """The instant that a text names when read as UTC; as strict as ``parse_date_text``.

    The offset is part of what is parsed, so a time that the session's zone skips
    in spring is not moved.
    """
    return F.try_to_timestamp(F.concat(_shaped(c, fmt), F.lit(" +0000")), F.lit(f"{fmt} xx"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
