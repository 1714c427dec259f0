"""Repairs between preparing listings and dropping incomplete ones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame

from tabprep.config import PipelineConfig
from tabprep.functions.columns import string_columns
from tabprep.operators.filling import fill_missing, fit_fills, fit_spellings, merge_spellings
from tabprep.session import Scratch

# Numbers that similar cars can lend each other; a price is never made up.
FILLED_NUMBERS = ("door_count", "fiscal_power", "year", "mileage")


def repair_cells(rows: DataFrame, cfg: PipelineConfig, scratch: Scratch, learn_from: Column | None = None, count: str | None = None,
                 merge: bool = True, fill: bool = True) -> DataFrame:
    """Prepared rows with one spelling per category and missing cells filled from similar cars.

    ``learn_from`` is a condition on the rows that teach; all do without it.  Mileages are
    filled where they are numbers, not texts.
    """
    def teachers(df: DataFrame) -> DataFrame:
        return df if learn_from is None else df.filter(learn_from)

    rows = scratch.keep(rows)
    if merge:
        spellings = scratch.keep(fit_spellings(teachers(rows), cfg.categorical_columns))
        rows = scratch.keep(merge_spellings(rows, cfg.categorical_columns, spellings))
    if fill:
        numbers = [c for c in FILLED_NUMBERS if c not in string_columns(rows)]
        fills = fit_fills(teachers(rows), cfg.categorical_columns, numbers)
        # Written, these small tables have a known size, and joining them needs no shuffle of the rows.
        fills = replace(fills, by_both=scratch.keep(fills.by_both), by_first=scratch.keep(fills.by_first))
        rows = fill_missing(rows, fills, count)
    return rows
