"""Kilometres from mileage texts with blanks, units or bucket ranges.

An amount is ASCII digits, unbroken or in groups of thousands split by single
blanks, optionally followed by the unit km.  A blank is a space, a no-break space
or a narrow no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.config import SENTINEL
from tabprep.functions.numeric import to_double
from tabprep.functions.sentinel import is_sentinel

BLANK = "[ \u00a0\u202f]"
AMOUNT = f"([0-9]{{1,3}}(?:{BLANK}[0-9]{{3}})+|[0-9]+)(?:{BLANK}*[kK][mM])?"
ONE_AMOUNT = rf"\A{BLANK}*{AMOUNT}{BLANK}*\z"
TWO_AMOUNTS = rf"\A{BLANK}*{AMOUNT}{BLANK}*-{BLANK}*{AMOUNT}{BLANK}*\z"


def _amount(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_replace(F.regexp_extract(text, pattern, group), BLANK, "").try_cast("double")


def mileage_method(text: Column, sentinel: str = SENTINEL) -> Column:
    """How ``mileage_km`` reads a text: missing, number, cleaned, range or unreadable."""
    missing = text.isNull() | text.rlike(rf"\A{BLANK}*\z") | is_sentinel(text, sentinel)
    return (F.when(missing, "missing").when(to_double(text).isNotNull(), "number")
            .when(text.rlike(ONE_AMOUNT), "cleaned").when(text.rlike(TWO_AMOUNTS), "range").otherwise("unreadable"))


def mileage_km(text: Column, sentinel: str = SENTINEL) -> Column:
    """The kilometres that a text states, the midpoint for a range, NULL if missing or unreadable."""
    method = mileage_method(text, sentinel)
    middle = (_amount(text, TWO_AMOUNTS, 1) + _amount(text, TWO_AMOUNTS, 2)) / 2
    return (F.when(method == "number", to_double(text)).when(method == "cleaned", _amount(text, ONE_AMOUNT, 1))
            .when(method == "range", middle))
