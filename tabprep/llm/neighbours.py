"""Approximate nearest neighbours by cosine, from a forest of random-projection trees.

The trees are fitted on a bounded sample and then hold every vector.  A query
walks all trees through one priority queue, ordered by how far it lies from the
cuts that would lead it elsewhere, and opens the same share of all leaves at any
table size.  Each opened leaf is compared exactly, in the task that holds it, and
gives its few best; the best of all leaves are the answer.

Equal vectors are one entry with their smallest ids, so a vector that many rows
share does not fill a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.session import Scratch

TREES = 8
DEPTH = 7
# Leaves that a query opens, of TREES * 2**DEPTH.  On 64 dimensions without clusters this finds about 95 %.
OPENED_LEAVES = 128
SAMPLE_VECTORS = 8_000
# A leaf with more vectors than this is compared in several blocks.
BLOCK_VECTORS = 4_096


class ProjectionForest:
    """Trees whose nodes cut at the median of the sample's projections on a random direction."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 7):
        self.depth = depth
        self.directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        # Nodes are numbered from 1, the children of n are 2n and 2n + 1.
        self.cuts = np.zeros((trees, 2**depth))
        for tree in range(trees):
            node = np.ones(len(sample), dtype=np.int64)
            for level in range(depth):
                along = sample @ self.directions[tree, level]
                for n in np.unique(node):
                    self.cuts[tree, n] = np.median(along[node == n])
                node = 2 * node + (along > self.cuts[tree, node])

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector in each tree, numbered over the whole forest."""
        found = []
        for tree in range(len(self.cuts)):
            node = np.ones(len(unit), dtype=np.int64)
            for level in range(self.depth):
                node = 2 * node + (unit @ self.directions[tree, level] > self.cuts[tree, node])
            found.append(node + (tree - 1) * 2**self.depth)
        return np.stack(found, axis=1)

    def search(self, unit: np.ndarray, opened: int) -> list[int]:
        """The ``opened`` most promising leaves of all trees for one unit vector."""
        along = self.directions @ unit
        queue = [(-np.inf, tree, 1, 0) for tree in range(len(self.cuts))]
        found: list[int] = []
        while queue and len(found) < opened:
            cost, tree, node, level = heappop(queue)
            if level == self.depth:
                found.append(node + (tree - 1) * 2**self.depth)
                continue
            margin = float(along[tree, level] - self.cuts[tree, node])
            heappush(queue, (max(cost, -margin), tree, 2 * node + 1, level + 1))
            heappush(queue, (max(cost, margin), tree, 2 * node, level + 1))
        return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors.to_numpy(zero_copy_only=False)])


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct(rows: DataFrame, most: int) -> DataFrame:
    """``(vector, ids)``: each vector once, with the smallest ``most`` ids of the rows that hold it."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            seen: dict[tuple, int] = {}
            kept = []
            vectors = batch.column(1).to_numpy(zero_copy_only=False)
            for row in order.tolist():
                key = vectors[row].tobytes()
                seen[key] = seen.get(key, 0) + 1
                if seen[key] <= most:
                    kept.append(row)
            yield batch.take(pa.array(kept, pa.int64()))

    thinned = rows.mapInArrow(combine, rows.schema)
    return thinned.groupBy("vector").agg(F.slice(F.array_sort(F.collect_set("id")), 1, most).alias("ids"))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 5,
    opened: int = OPENED_LEAVES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The nearest rows to each row that meets ``is_query``, a condition on the columns of ``vectors``.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the cosine in
    double precision on the original vectors; ties go to the smaller id.  A query's
    own id is not among its neighbours; a query with fewer candidates gets them
    all.  Rows with a null id or whose vector is null, empty, all zero, of another
    length than most of the sample, or holds null or non-finite numbers take no part.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    result = T.StructType.fromDDL(f"query_id long, rank int, `{id_col}` long, score double")
    points = scratch.keep(_distinct(rows.select("id", "vector"), neighbours + 1).withColumn("point", F.monotonically_increasing_id()))
    sample = [r["vector"] for r in points.orderBy(F.xxhash64("vector"), "point").limit(SAMPLE_VECTORS).select("vector").collect()]
    if not sample:
        return spark.createDataFrame([], result)
    lengths = [len(v) for v in sample]
    length = max(set(lengths), key=lengths.count)
    points = points.filter(F.size("vector") == length)
    forest = ProjectionForest(_units(np.array([v for v in sample if len(v) == length], dtype=np.float64)))
    blocks = -(-points.count() // (2**DEPTH * BLOCK_VECTORS))
    vector_type = points.schema["vector"].dataType.simpleString()

    def file_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(_units(_matrix(batch.column("vector"))))
                block = batch.column("point").to_numpy() % blocks
                for tree in range(leaves.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaves[:, tree] * blocks + block), *(batch.column(c) for c in ("point", "vector", "ids"))],
                        names=["leaf", "point", "vector", "ids"])

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                visits = [forest.search(unit, opened) for unit in _units(_matrix(batch.column("vector")))]
                leaf = (np.repeat(np.concatenate(visits), blocks) * blocks
                        + np.tile(np.arange(blocks), sum(map(len, visits))))
                at = pa.array(np.repeat(np.arange(len(visits)), [len(v) * blocks for v in visits]))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("point").take(at), batch.column("vector").take(at)],
                                                 names=["leaf", "asking", "vector"])

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return pa.table({"asking": pa.array([], pa.int64()), "point": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        held, asked = held.combine_chunks(), asked.combine_chunks()
        a, b = _matrix(asked["vector"].combine_chunks()), _matrix(held["vector"].combine_chunks())
        scores = (a @ b.T) / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)[None, :])
        # Ties at the edge are settled by id, so the points are put in that order first.
        first_id = np.array([ids[0] for ids in held["ids"].to_pylist()])
        order = np.argsort(first_id, kind="stable")
        best = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, : neighbours + 1]]
        at = pa.array(best.ravel())
        return pa.table({"asking": pa.array(np.repeat(asked["asking"].to_numpy(), best.shape[1])), "point": held["point"].take(at),
                         "score": np.take_along_axis(scores, best, axis=1).ravel(), "ids": held["ids"].take(at)})

    asking = scratch.keep(rows.filter("asks").select(F.col("id").alias("query_id"), "vector").distinct()
                          .join(points.select("vector", "point"), "vector").select("query_id", F.col("point").alias("asking")))
    asked = points.join(asking.select(F.col("asking").alias("point")).distinct(), "point", "left_semi")
    filed = points.mapInArrow(file_points, f"leaf long, point long, vector {vector_type}, ids array<long>")
    visits = asked.select("point", "vector").mapInArrow(open_leaves, f"leaf long, asking long, vector {vector_type}")
    found = filed.groupBy("leaf").cogroup(visits.groupBy("leaf")).applyInArrow(
        compare, "asking long, point long, score double, ids array<long>")
    near = found.groupBy("asking", "point").agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
    # One query has at most `opened * blocks * (neighbours + 1)` candidates here.
    ranked = scratch.keep(near.select("asking", F.explode("ids").alias("id"), "score").groupBy("asking").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, neighbours + 1).alias("near")))
    own = F.filter("near", lambda n: n["id"] != F.col("query_id"))
    answers = asking.join(ranked, "asking").select("query_id", F.posexplode(F.slice(own, 1, neighbours)).alias("at", "n"))
    return answers.select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias(id_col), (-F.col("n.far")).alias("score"))
