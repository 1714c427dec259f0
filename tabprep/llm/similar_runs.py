"""Links between similar runs of word shingles, within and across documents.

A run is a document or a part of it, known by where it starts and how many
shingles it has.  Runs that share a MinHash band key may be similar.  What they
connect is split into clusters, and each cluster is compared exactly in tiles:

* a large cluster is banded by set size, so that a run only meets runs of its own
  and of neighbouring bands, and each band is cut into tiles of a bounded number
  of runs;
* within a tile, the bits that one set's hashed bitmap has and the other's lacks
  bound their overlap from above; pairs that could still be similar have their
  sorted hashes intersected;
* pairs that earlier links already connect are skipped, so a tile returns fewer
  links than it has runs, however alike they are.

Equal runs are one node from the start.  Joins with texts and band keys are
sort-merge joins at every size of the table, so that a frequent key can be split
and no task has to hold one side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text, with_id
from tabprep.llm.shingles import WordHashes, digests, shingles
from tabprep.operators.components import linked_components
from tabprep.session import Scratch

# Jaccard similarity from which runs are linked, in hundredths.
SIMILAR = 75
# Runs of a large cluster that one tile holds of each side.
TILE_RUNS = 64


@dataclass(frozen=True)
class Cut:
    """Runs of one text: first shingles, numbers of shingles, of distinct ones, digests, and band keys of each."""

    starts: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    keys: list[np.ndarray]


@dataclass(frozen=True)
class SimilarRuns:
    """``runs`` (id, start, length, size, node) and ``links`` (node, component)."""

    runs: DataFrame
    links: DataFrame


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = 1 << int(np.clip(np.ceil(np.log2(8 * max(map(len, sets)))), 9, 16))
    marked = np.zeros((len(sets), bits), dtype=bool)
    for row, hashes in enumerate(sets):
        marked[row, (hashes >> np.uint64(40)) % np.uint64(bits)] = True
    return np.packbits(marked, axis=1).view(np.uint64)


def similar_pairs(sets: list[np.ndarray], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar ones; each set is a sorted array of distinct hashes."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    maps, root, found = _bitmaps(sets), np.arange(len(sets)), []
    for place, a in enumerate(order[:-1]):
        others = order[place + 1 :]
        others = others[(root[others] != root[a]) & (100 * sizes[a] >= similar * sizes[others])]
        lacking = np.bitwise_count(maps[a] & ~maps[others]).sum(axis=1, dtype=np.int64)
        overlap = sizes[a] - lacking
        for b in others[100 * overlap >= similar * (sizes[a] + sizes[others] - overlap)]:
            if root[a] != root[b]:
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= similar * (sizes[a] + sizes[b] - shared):
                    found.append((int(a), int(b)))
                    root[root == root[b]] = root[a]
    return found


def _tiles(chosen: DataFrame, scratch: Scratch) -> DataFrame:
    """``chosen`` with ``tiles``: names of the comparisons within its cluster that a run takes part in."""
    # Neighbouring bands hold all sizes that similar sets can have.
    band = F.floor(F.log(F.col("size") + 0.5) / F.log(F.lit(100 / SIMILAR))).cast("int")
    chosen = chosen.withColumn("band", band)
    clusters = scratch.keep(chosen.groupBy(F.col("cluster").alias("c")).agg(
        F.count("*").alias("members"), F.collect_set("band").alias("bands")))
    parts = F.ceil(F.col("members") / TILE_RUNS).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")

    def name(low_band, low, high_band, high):
        return F.concat_ws("/", low_band, low, high_band, high)

    every = F.sequence(F.lit(0), parts - 1)
    same = F.transform(every, lambda part: name(F.col("band"), F.least(own, part), F.col("band"), F.greatest(own, part)))
    above = F.transform(every, lambda part: name(F.col("band"), own, F.col("band") + 1, part))
    below = F.transform(every, lambda part: name(F.col("band") - 1, part, F.col("band"), own))
    nothing = F.array().cast("array<string>")
    tiles = F.when(parts == 1, F.array(F.lit(""))).otherwise(F.concat(
        same, F.when(F.array_contains("bands", F.col("band") + 1), above).otherwise(nothing),
        F.when(F.array_contains("bands", F.col("band") - 1), below).otherwise(nothing)))
    return chosen.join(clusters, F.col("cluster") == F.col("c")).select(
        "id", "unnamed", "start", "length", "node", "cluster", tiles.alias("tiles"))


def link_similar_runs(
    docs: DataFrame,
    cutter: Callable[[], Callable[[np.ndarray], Cut]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarRuns:
    """Find runs of at least 75 % Jaccard similarity among the runs that ``cutter()`` makes of a text's shingles.

    Null texts count as empty.
    """
    scratch = Scratch(docs.sparkSession, "similar-runs")
    # Rows without an id are told apart by their text.
    unnamed = F.when(F.col(id_col).isNull(), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    texts = id_and_text(docs, id_col, text_col, unnamed.alias("unnamed"))
    schema = with_id(texts, "id", "unnamed long, start int, length int, size int, node long, keys array<long>")

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cut = WordHashes(), cutter()
        for batch in batches:
            cuts = [cut(shingles(words.of(text))) for text in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(cuts)), [len(c.starts) for c in cuts])
            if not len(rows):
                continue
            keys = [k for c in cuts for k in c.keys]
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(rows)) for c in (0, 2)),
                *(pa.array(np.concatenate([getattr(c, f) for c in cuts]).astype(np.int32)) for f in ("starts", "lengths", "sizes")),
                pa.array(np.concatenate([c.nodes for c in cuts])),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(keys))),
            ], names=schema.fieldNames())

    runs = scratch.keep(texts.mapInArrow(cut_texts, schema))
    keyed = runs.select("id", "unnamed", "start", "length", "size", "node", F.explode("keys").alias("key"))
    shared = keyed.groupBy(F.col("key").alias("k")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"))
    shared = scratch.keep(shared.filter("first != last").select("k", "first"))
    met = scratch.keep(keyed.join(shared.hint("merge"), F.col("key") == F.col("k")).drop("key", "k").distinct())

    near = linked_components(met.select(F.col("node").alias("a"), F.col("first").alias("b")))
    near = scratch.keep(near.union(near.select("component", "component").distinct()).toDF("n", "cluster"))
    # A row with an id stands for equal runs if there is one.
    first_run = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "unnamed", "start", "length", "size"))
    chosen = scratch.keep(met.groupBy("node").agg(first_run.alias("run")))
    chosen = scratch.keep(chosen.join(near, F.col("node") == F.col("n")).select("run.*", "node", "cluster"))
    wanted = scratch.keep(_tiles(chosen, scratch).groupBy(F.col("id").alias("of"), F.col("unnamed").alias("of_unnamed")).agg(
        F.collect_list(F.struct("start", "length", "node", "cluster", "tiles")).alias("wanted")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = []
            for text, runs_wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                hashes = shingles(words.of(text))
                for run in runs_wanted:
                    start, length = run["start"], run["length"]
                    # Another row may have the same id and another text.
                    if start + length <= len(hashes) and digests(hashes, np.array([start]), length)[0] == run["node"]:
                        found.append((run["cluster"], run["node"], run["tiles"], np.unique(hashes[start : start + length]).tobytes()))
            cluster, node, tiles, sets = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                pa.array(cluster, pa.int64()), pa.array(node, pa.int64()), pa.array(tiles, pa.list_(pa.string())),
                pa.array(sets, pa.binary())], names=["cluster", "node", "tiles", "hashes"])

    def compare(tile: pa.Table) -> pa.Table:
        nodes, first = np.unique(tile["node"].to_numpy(), return_index=True)
        hashes = tile["hashes"].to_pylist()
        pairs = similar_pairs([np.frombuffer(hashes[i], np.uint64) for i in first]) if len(nodes) > 1 else []
        return pa.table({"a": pa.array([nodes[a] for a, _ in pairs], pa.int64()), "b": pa.array([nodes[b] for _, b in pairs], pa.int64())})

    same_row = F.col("id").eqNullSafe(F.col("of")) & F.col("unnamed").eqNullSafe(F.col("of_unnamed"))
    sets = texts.join(wanted.hint("merge"), same_row).select("text", "wanted").mapInArrow(
        gather, "cluster long, node long, tiles array<string>, hashes binary")
    tiled = sets.select("cluster", F.explode("tiles").alias("tile"), "node", "hashes")
    links = tiled.groupBy("cluster", "tile").applyInArrow(compare, "a long, b long")
    return SimilarRuns(runs.drop("keys", "unnamed"), linked_components(links))
