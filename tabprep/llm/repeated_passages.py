"""Passages that repeat across documents, wherever they stand in the text, in their full length.

Copied passages rarely keep to line breaks, so they are found by content: the
smallest hash of every window marks a short run of words, a seed.  Any 20 words
that two documents share hold a seed, and both documents mark it.  The document
with the smallest id that holds a seed keeps it.  Seeds that follow each other in
the same way in both documents are one part, which is extended at both ends as
far as the words agree.  Parts are joined over changed words while the whole
stays similar, so near copies are found in full too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text, with_id
from tabprep.llm.shingles import SHINGLE_WORDS, WordHashes, digests, mix, shingles
from tabprep.llm.similar_runs import SIMILAR
from tabprep.session import Scratch

# Words of the shortest passage.
PASSAGE_WORDS = 20
# Shared passages of SEED_WORDS + WINDOW - 1 words, 20, always hold a seed; two seeds in a row leave no word between them.
SEED_WORDS = 11
WINDOW = 10

_SEED_SHINGLES = SEED_WORDS - SHINGLE_WORDS + 1
_PLACE_BITS = np.uint64((1 << 28) - 1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every window of ``width`` values."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return least


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and digests of a text's seeds."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = shingles(words)
    nodes = digests(hashes, np.arange(len(hashes) - _SEED_SHINGLES + 1), _SEED_SHINGLES)
    # The place in the low bits travels with the hash, so each window's minimum tells where it is.
    least = _window_minima((mix(nodes.view(np.uint64)) & ~_PLACE_BITS) | np.arange(len(nodes), dtype=np.uint64), WINDOW)
    starts = (least[np.append(True, least[1:] != least[:-1])] & _PLACE_BITS).astype(np.int64)
    return starts, nodes[starts]


def _lists(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(dtype)))


def join_parts(parts: list[dict]) -> list[dict]:
    """Parts of one document, joined where what they span is similar to what they span in the keeping document.

    Parts that belong to fewer than 20 repeated words in a row are left out.
    """
    joined, latest = [], {}
    for part in sorted(parts, key=lambda p: (p["first"], p["end"])):
        part = part | {"shared": part["end"] - part["first"] - SHINGLE_WORDS + 1}
        before = latest.get(part["home"])
        if before and part["end"] > before["end"] and part["home_first"] >= before["home_first"] and part["home_end"] > before["home_end"]:
            overlap = max(0, before["end"] - part["first"] - SHINGLE_WORDS + 1)
            shared = before["shared"] + part["shared"] - overlap
            here = part["end"] - before["first"] - SHINGLE_WORDS + 1
            there = part["home_end"] - before["home_first"] - SHINGLE_WORDS + 1
            if 100 * shared >= SIMILAR * (here + there - shared):
                before.update(end=part["end"], home_end=part["home_end"], shared=shared)
                continue
        joined.append(part)
        latest[part["home"]] = part
    found, row, first, end = [], [], 0, -1
    for part in [*sorted(joined, key=lambda p: p["first"]), None]:
        if part is None or part["first"] > end:
            found += row if end - first >= PASSAGE_WORDS else []
            row, first, end = [], part and part["first"], -1
        if part:
            row.append(part)
            end = max(end, part["end"])
    return found


def _extended(parts: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``parts`` with both ends moved as far as the words agree with those of the keeping document."""
    ends = [("first", "home_first"), ("end", "home_end")]
    places = [parts.select(F.col(row).alias("of"), F.col(place).alias("at"))
              for pair in ends for row, place in zip(("row", "home"), pair)]
    asked = places[0].union(places[1]).union(places[2]).union(places[3]).distinct()
    asked = scratch.keep(asked.groupBy("of").agg(F.collect_list("at").alias("at")))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, before, after = [], [], [], []
            for row, text, at in zip(*(batch.column(c).to_pylist() for c in range(3))):
                for place in at:
                    rows.append(row)
                    places.append(place)
                    before.append(text[max(0, 2 * (place - WINDOW)) : 2 * place])
                    after.append(text[2 * place : 2 * (place + WINDOW)])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(places, pa.int32()),
                                              pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                                             names=["of", "at", "before", "after"])

    near = scratch.keep(texts.select("row", "words").join(asked.hint("merge"), F.col("row") == F.col("of")).select(
        "row", "words", "at").mapInArrow(surroundings, "of long, at int, before binary, after binary"))
    for n, (place, home_place) in enumerate(ends):
        side = "after" if n else "before"
        for name, row, at in (("here", "row", place), ("there", "home", home_place)):
            text = near.select(F.col("of").alias("o"), F.col("at").alias("a"), F.col(side).alias(f"{name}_{side}"))
            parts = parts.join(text.hint("merge"), (F.col(row) == F.col("o")) & (F.col(at) == F.col("a"))).drop("o", "a")
    parts = scratch.keep(parts)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grown = []
            for a, b, step in (("here_before", "there_before", -1), ("here_after", "there_after", 1)):
                agreed = []
                for x, y in zip(batch.column(a).to_pylist(), batch.column(b).to_pylist()):
                    words = 0
                    while 2 * words < min(len(x), len(y)):
                        at = 2 * words if step > 0 else -2 * words - 2
                        if x[at : at + 2 or None] != y[at : at + 2 or None]:
                            break
                        words += 1
                    agreed.append(step * words)
                grown.append(np.array(agreed, np.int32))
            moved = {"first": grown[0], "home_first": grown[0], "end": grown[1], "home_end": grown[1]}
            yield pa.RecordBatch.from_arrays([
                pa.array(batch.column(c).to_numpy() + moved[c]) if c in moved else batch.column(c) for c in names], names=names)

    names = ["row", "home", "first", "end", "home_first", "home_end"]
    return parts.mapInArrow(extend, parts.select(names).schema)


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least 20 words that documents share, exactly or nearly, at every place where they lie.

    Returns the id column, ``first_word`` and ``words`` for where the passage lies,
    counted in words between blanks, ``passage_id`` for the passage, ``documents``,
    how many hold some of it, ``keep_id``, the smallest id among them, and
    ``removed``, which is true in all documents but that one.  Where several
    documents keep parts of a passage, each part is a row.  Documents of fewer
    words, null texts and passages repeated within one document only give no rows.

    Words are compared with the document that keeps the nearest seed.  If that
    document holds only the seed's surroundings, up to 10 words at the end of what
    two others share are not reported, nor is a passage of few seeds if all of them
    are kept where less than 20 words agree.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = id_and_text(docs, id_col, text_col, F.monotonically_increasing_id().alias("row"))
    schema = with_id(texts, "id", "row long, words binary, starts array<int>, nodes array<long>")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            if not batch.num_rows:
                continue
            words = [hashes.of(text) for text in batch.column(1).to_pylist()]
            starts, nodes = zip(*map(_seeds, words))
            # 16 bits of each word are enough to tell where two passages part.
            short = pa.array([w.astype(np.uint16).tobytes() for w in words], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), short, _lists(starts, np.int32), _lists(nodes, np.int64)],
                                             names=schema.fieldNames())

    texts = scratch.keep(texts.mapInArrow(mark, schema))
    seeds = texts.select("id", "row", F.explode(F.arrays_zip("starts", "nodes")).alias("seed")).select(
        "id", "row", F.col("seed.starts").alias("start"), F.col("seed.nodes").alias("node"))
    shared = seeds.groupBy(F.col("node").alias("n")).agg(
        F.min("id").alias("keep_id"), F.max("id").alias("last"), F.count("id").alias("named"), F.count("*").alias("all"))
    shared = scratch.keep(shared.filter("keep_id != last or named > 0 and named < all").select("n", "keep_id"))
    marks = scratch.keep(seeds.join(shared.hint("merge"), F.col("node") == F.col("n")).drop("n"))
    homes = scratch.keep(marks.filter("id = keep_id").groupBy(F.col("node").alias("n")).agg(
        F.min(F.struct("row", "start")).alias("at")).select("n", F.col("at.row").alias("home"), F.col("at.start").alias("home_start")))
    placed = marks.join(homes.hint("merge"), F.col("node") == F.col("n")).filter("row != home or start != home_start")

    order = Window.partitionBy("row").orderBy("start")
    apart = F.col("start") - F.lag("start").over(order)
    follows = (F.lag("home").over(order) == F.col("home")) & (apart <= WINDOW) & (F.col("home_start") - F.lag("home_start").over(order) == apart)
    parts = placed.select("row", "start", "home", "home_start", F.coalesce((~follows).cast("int"), F.lit(1)).alias("new"))
    parts = parts.withColumn("part", F.sum("new").over(order)).groupBy("row", "part").agg(
        F.min("home").alias("home"), F.min("start").alias("first"), (F.max("start") + SEED_WORDS).alias("end"),
        F.min("home_start").alias("home_first"), (F.max("home_start") + SEED_WORDS).alias("home_end")).drop("part")
    parts = _extended(scratch.keep(parts), texts, scratch)

    fields = ["first", "end", "home", "home_first", "home_end"]

    def join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part | {"row": row} for row, parts in zip(*(c.to_pylist() for c in batch.columns)) for part in join_parts(parts)]
            yield pa.RecordBatch.from_arrays([pa.array([p[f] for p in found], pa.int64()) for f in ["row", *fields]], names=["row", *fields])

    copies = scratch.keep(parts.groupBy("row").agg(F.collect_set(F.struct(*fields)).alias("parts")).mapInArrow(
        join_all, ", ".join(f"{f} long" for f in ["row", *fields])))
    # What overlaps in the document that keeps it is one passage.
    ranges = copies.select("home", "home_first", "home_end").distinct()
    before = Window.partitionBy("home").orderBy("home_first", "home_end")
    reached = F.max("home_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("new", F.when(F.col("home_first") < reached, 0).otherwise(1)).withColumn("n", F.sum("new").over(before))
    ranges = scratch.keep(ranges.select(F.col("home").alias("h"), F.col("home_first").alias("f"), F.col("home_end").alias("e"),
                                        F.xxhash64("home", "n").alias("passage_id")))
    same = (F.col("home") == F.col("h")) & (F.col("home_first") == F.col("f")) & (F.col("home_end") == F.col("e"))
    kept = ranges.groupBy("h", "passage_id").agg(F.min("f").alias("first"), F.max("e").alias("end")).select(
        F.col("h").alias("row"), "first", "end", "passage_id", F.col("h").alias("home"))
    places = copies.join(ranges.hint("merge"), same).select("row", "first", "end", "passage_id", "home").union(kept)
    ids = texts.select("id", F.col("row").alias("r"))
    places = places.join(ids.hint("merge"), F.col("row") == F.col("r")).drop("r")
    places = scratch.keep(places.join(ids.select(F.col("id").alias("keep_id"), "r").hint("merge"), F.col("home") == F.col("r")).drop("r"))
    # Counting each document once comes first, so a passage in very many documents is counted by many tasks.
    holders = scratch.keep(places.select("passage_id", "id").distinct().groupBy(F.col("passage_id").alias("p")).agg(F.count("*").alias("documents")))
    return places.join(holders, F.col("passage_id") == F.col("p")).filter("documents > 1").select(
        F.col("id").alias(id_col), F.col("first").cast("int").alias("first_word"), (F.col("end") - F.col("first")).cast("int").alias("words"),
        "passage_id", "documents", "keep_id", (~F.col("id").eqNullSafe(F.col("keep_id"))).alias("removed"))
