"""Connected components of nodes that edges or shared groups link.

Edges run from a larger node to a smaller one.  Each round first moves every
edge's lower end to the smallest neighbour of that end, then ties all lower
neighbours of a node to the smallest of them.  Paths shorten by a factor each
round, so the number of rounds grows with the logarithm of the longest path.
Once every node has a single lower neighbour, the edges are trees, and following
two steps at a time leads each node to the smallest one of its component.

Every step is written to a table, so lineage stays short, sizes are known to the
planner, and the joins on a node with very many neighbours can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))


def linked_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edge table ``(a, b)`` but the smallest of each component.

    The component is its smallest node.  Edges with a null end and loops are left
    out.  The result reads a written table.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.keep(edges.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    lower = scratch.keep(_smallest(links))
    while links.count() != lower.count():
        jumped = scratch.keep(links.join(lower, F.col("low") == F.col("node"), "left").select(
            "high", F.coalesce("smallest", "low").alias("low")).distinct())
        root = scratch.keep(_smallest(jumped))
        tied = jumped.join(root, F.col("high") == F.col("node")).select(
            F.explode(F.array("high", "low")).alias("high"), F.col("smallest").alias("low"))
        links = scratch.keep(tied.filter("high != low").distinct())
        lower = scratch.keep(_smallest(links))
    following = F.col("a.smallest") == F.col("b.node")
    while not lower.alias("a").join(lower.alias("b"), following, "left_semi").isEmpty():
        lower = scratch.keep(lower.alias("a").join(lower.alias("b"), following, "left").select(
            "a.node", F.coalesce("b.smallest", "a.smallest").alias("smallest")))
    return lower.select("node", F.col("smallest").alias("component"))


def connected_components(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; the component is its smallest node.

    ``memberships`` has columns ``node`` and ``group``: all nodes of a group are
    linked, without ever emitting the pairs.  ``nodes`` has column ``node`` and may
    hold nodes with no group, which stay alone.
    """
    scratch = Scratch(memberships.sparkSession, "groups")
    members = memberships.select("node", "group").filter("node is not null and group is not null")
    first = scratch.keep(members.groupBy(F.col("group").alias("g")).agg(F.min("node").alias("first"), F.max("node").alias("last"))
                         .filter("first != last").select("g", "first"))
    edges = members.join(first, F.col("group") == F.col("g")).select(F.col("node").alias("a"), F.col("first").alias("b"))
    found = linked_components(edges).withColumnRenamed("node", "linked")
    return nodes.select("node").distinct().join(found, F.col("node") == F.col("linked"), "left").select(
        "node", F.coalesce("component", "node").alias("component"))
