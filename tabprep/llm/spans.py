"""Spans of regular expression matches in texts, as Spark expressions.

A span counts code points: ``start`` is that of its first, ``end`` the one after
its last.  Spans are structs that sort by start, then by the rank of their kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def running(values: Column, combine) -> Column:
    """Every element combined with all before it.

    Each pass doubles the stretch that an element covers, so n elements take
    n log n steps.  Appending to an array in a fold would copy it every time.
    """
    def widen(done: Column, width: Column) -> Column:
        wider = F.transform(done, lambda value, i: F.when(i >= width, combine(F.get(done, i - width), value)).otherwise(value))
        return F.when(F.size(done) > width, wider).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << bit) for bit in range(31)]), values, widen)


def with_code_points(text: Column, use) -> Column:
    """What ``use`` makes of the text in a form that ``cut`` can slice without reading it from the start."""
    return F.get(F.transform(F.array(F.encode(text, "UTF-32")), use), 0)


def cut(code_points: Column, start: Column, end: Column) -> Column:
    # Decoding drops a byte order mark in front; with this one there, those of the text stay.
    mark = F.lit(bytes([0, 0, 0xFE, 0xFF]))
    return F.decode(F.concat(mark, code_points.substr(start * 4 + 1, (end - start) * 4)), "UTF-32")


def match_spans(text: Column, pattern: str, kind: str, rank: int, keep=None, group: int = 0, score: float = 1.0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in time n log n for n matches.

    ``keep`` gets what ``group`` matched and says whether the match counts.
    Matches must not be empty.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    # The text after the last match has no match beside it.
    found = F.filter(found, lambda m: m["match"].isNotNull())
    sizes = F.transform(found, lambda m: F.struct(
        (F.char_length(m["gap"]) + F.char_length(m["match"])).alias("end"), F.char_length(m["match"]).alias("size"),
        (F.lit(True) if keep is None else keep(m["part"])).alias("kept")))
    ends = running(sizes, lambda before, m: F.struct((before["end"] + m["end"]).alias("end"), m["size"].alias("size"), m["kept"].alias("kept")))
    spans = F.transform(F.filter(ends, lambda m: m["kept"]), lambda m: F.struct(
        (m["end"] - m["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"),
        F.lit(score).alias("score")))
    return F.when(text.rlike(pattern), spans.cast(SPAN_TYPE)).otherwise(no_spans())


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spell(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, instead: str) -> Column:
    """The text with each run of overlapping spans, which must be sorted, replaced by ``instead``."""
    between = F.arrays_zip(F.concat(F.array(F.lit(0)), spans["end"]).alias("start"),
                           F.concat(spans["start"], F.array(F.char_length(text))).alias("end"))
    # What lies between two spans starts where the spans so far reach, and is none if they reach past the next one.
    between = running(between, lambda before, gap: F.struct(F.greatest(before["start"], gap["start"]).alias("start"), gap["end"].alias("end")))
    between = F.filter(between, lambda gap: gap["start"] <= gap["end"])
    masked = with_code_points(text, lambda points: F.array_join(
        F.transform(between, lambda gap: cut(points, gap["start"], gap["end"])), instead))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
