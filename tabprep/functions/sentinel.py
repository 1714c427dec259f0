"""The escaped missing-value sentinel."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.config import SENTINEL


def is_sentinel(c: Column, sentinel: str = SENTINEL, pattern: str | None = None) -> Column:
    """True when the cell contains the sentinel anywhere, in any letter case.

    ``pattern`` (a Java regular expression) replaces the literal test when given.
    The literal test is a lower-case substring search, cheaper than a regex.
    NULL cells give NULL.
    """
    if pattern is not None:
        return c.rlike(pattern)
    found = F.lower(c).contains(F.lit(sentinel.lower()))
    # Signs before the first letter have no case: few texts hold them, and only those are put in lower case.
    signs = re.match("[!-@\\[-`]*", sentinel)[0]
    return c.contains(F.lit(signs)) & found if signs else found
