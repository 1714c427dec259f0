"""Running results over the ordered rows of a key that may be too large for one task.

A window ``partitionBy(key).orderBy(order)`` sorts each key in a single task.
``OrderedRows`` cuts the rows, sorted by key and order, into parts of similar
size instead; a key with very many rows spans several parts.  Rows that are
equal in key and order stay in one part.  A window over (part, key) then works
within a part, and ``carried`` tells each part what the parts before it (or
after it) hold for a key that spans them.
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabprep.session import Scratch

PART = "__part"


class OrderedRows:
    """``df`` with its part number in the column ``PART``, written once."""

    def __init__(self, df: DataFrame, key: str, order: str, scratch: Scratch, parts: int | None = None):
        self.key, self.order = key, order
        n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.rows = scratch.keep(df.repartitionByRange(n, key, order).withColumn(PART, F.spark_partition_id()))
        ends = self.rows.groupBy(PART).agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("ends"))
        spans = ends.select(F.explode("ends").alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        # At most one key for each part.
        self._spanning = F.broadcast(spans.filter("n > 1").select(key))

    def window(self) -> WindowSpec:
        """The rows of one key within one part, in order."""
        return Window.partitionBy(PART, self.key).orderBy(self.order)

    def carried(self, rows: DataFrame, summaries: Mapping[str, Column], fold: Callable[[str], Column],
                from_later: bool = False) -> DataFrame:
        """Per part and spanning key, what the other parts on one side hold.

        ``summaries`` are aggregates over the rows of a key in one part;
        ``fold`` combines a summary's values, nearest part last.
        """
        runs = rows.join(self._spanning, self.key, "left_semi").groupBy(PART, self.key).agg(
            *[c.alias(name) for name, c in summaries.items()])
        side = F.desc(PART) if from_later else F.asc(PART)
        others = Window.partitionBy(self.key).orderBy(side).rowsBetween(Window.unboundedPreceding, -1)
        return runs.select(PART, self.key, *[fold(name).over(others).alias(name) for name in summaries])
