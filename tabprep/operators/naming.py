"""Column renaming: exact, loose (containment) and mis-decoded name repair."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.config import EquipmentTerm
from tabprep.functions.columns import qcol


def rename_exact(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Rename by an ordered old -> new mapping, each entry applied to the result
    of the previous ones; names match exactly and absent names are ignored."""
    items = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    names = list(df.columns)
    for old, new in items:
        names = [new if n == old else n for n in names]
    return df.select(*[qcol(c).alias(n) for c, n in zip(df.columns, names)])


def loose(name: str) -> str:
    """Lower-cased alphanumeric characters of a name (accents are alphanumeric)."""
    return "".join(ch.lower() for ch in name if ch.isalnum())


def resolve_names(headers: list[str], mapping: Iterable[tuple[str, str]]) -> list[str]:
    """Resolve a list of names by exact, else loose containment, matching.

    For each (key, value) in order: a name equal to the key is renamed; else the
    first name in original order whose loose form contains the key's, or is
    contained in it, is renamed, unless an earlier entry already renamed it to
    something other than a change of letter case, in which case the entry does
    nothing.  There is no similarity threshold.
    """
    current = list(headers)
    for key, value in mapping:
        if key in headers:
            idx = headers.index(key)
        else:
            lk = loose(key)
            idx = next((i for i, h in enumerate(headers) if lk in loose(h) or loose(h) in lk), None)
            if idx is None:
                continue
        if current[idx].lower() == headers[idx].lower():
            current[idx] = value
    return current


def rename_fuzzy(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Rename columns by ``resolve_names``; raises if two columns end up alike."""
    items = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    names = resolve_names(list(df.columns), items)
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate column names: {names}")
    return df.select(*[qcol(c).alias(n) for c, n in zip(df.columns, names)])


def loose_expr(c: Column) -> Column:
    """``loose`` as a Spark expression over a string column."""
    return F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]", ""))


def resolve_names_expr(headers: Column, mapping: Iterable[tuple[str, str]]) -> Column:
    """``resolve_names`` over an array<string> column, evaluated JVM-side.

    The entries are folded over the array with ``aggregate``, so each row (one
    file header) is resolved without leaving the executor.
    """
    entries = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(v).alias("v"), F.lit(loose(k)).alias("lk")) for k, v in mapping
    ])
    init = F.struct(headers.alias("cur"))

    def step(acc: Column, e: Column) -> Column:
        exact = F.array_position(headers, e["k"])
        matches = F.transform(headers, lambda h: loose_expr(h).contains(e["lk"]) | e["lk"].contains(loose_expr(h)))
        idx = F.when(exact > 0, exact).otherwise(F.array_position(matches, F.lit(True))).cast("int")
        cur = acc["cur"]
        untouched = F.lower(F.try_element_at(cur, F.greatest(idx, F.lit(1)))) == F.lower(
            F.try_element_at(headers, F.greatest(idx, F.lit(1))))
        new_cur = F.when(
            (idx > 0) & untouched,
            F.transform(cur, lambda x, i: F.when(i + 1 == idx, e["v"]).otherwise(x)),
        ).otherwise(cur)
        return F.struct(new_cur.alias("cur"))

    return F.aggregate(entries, init, step)["cur"]


def repair_column_names(df: DataFrame, terms: Iterable[EquipmentTerm]) -> DataFrame:
    """Rename flag columns that arrive under mis-decoded names to their English names."""
    aliases = {t.misdecoded_alias: t.flag for t in terms if t.misdecoded_alias}
    return df.select(*[qcol(c).alias(aliases.get(c, c)) for c in df.columns])
