"""Dense 0-based ranks within groups, for groups too large for one task.

``row_number`` over ``Window.partitionBy(group)`` sorts each group in one task.
``global_ranks`` instead range-partitions and sorts all rows by (group, order):
the range partitioner splits a large group across partitions.  Rows are
numbered with ``monotonically_increasing_id`` (partition in the high bits,
position in the low bits) and checkpointed; a small table with one row per
(partition, group) gives each group's offset in earlier partitions, and the
rank is that offset plus the row's position within its partition's run.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import materialize

_LOW_BITS = 33


def global_ranks(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """``df`` plus a column ``name``: 0, 1, 2, ... within each group, in ``order``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = materialize(ranged.select(F.monotonically_increasing_id().alias("__k"), "*"))
    pid = F.shiftright("__k", _LOW_BITS)
    runs = numbered.groupBy(pid.alias("__pid"), F.col(group).alias("__g")).agg(
        F.min("__k").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__g").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group) run: bounded by partitions plus groups.
    runs = runs.select("__pid", "__g", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    joined = numbered.join(F.broadcast(runs), (pid == F.col("__pid")) & F.col(group).eqNullSafe(F.col("__g")))
    rank = F.col("__offset") + F.col("__k") - F.col("__first")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], rank.alias(name))
