"""Consecutive rows within a key, without gathering a key into one task.

A window ``partitionBy(key).orderBy(order)`` sorts every key in a single task,
so one key holding a large share of the rows would overload it.  The rows are
range-partitioned and sorted by (key, order) instead: the range partitioner
samples the data and splits even a single key across partitions by its order
column.  Each task then pairs neighbours as they pass by, so the rows are
shuffled once and only pairs are written.  The first row of a partition meets the
last row of the previous non-empty partition through a table with one row per
partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import qcol
from tabprep.session import Scratch


def consecutive_pairs(df: DataFrame, key: str, order: str, partitions: int | None = None) -> DataFrame:
    """Pairs of consecutive rows of the same key, in ``order``.

    Output columns: ``prev`` and ``cur``, structs holding all input columns.
    Rows of one key with equal ``order`` values are neighbours in any order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("prev", row), T.StructField("cur", row)])
    at = df.columns.index(key)

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs without a part number, then one row with the partition's number, its last and its first row."""
        def paired(part: int | None, prev: pa.RecordBatch, cur: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part] * len(cur), pa.int32()), prev.to_struct_array(), cur.to_struct_array()],
                                              names=schema.fieldNames())

        first = last = None
        for batch in batches:
            if not len(batch):
                continue
            first = batch.slice(0, 1) if first is None else first
            rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            prev, cur = rows.slice(0, len(rows) - 1), rows.slice(1)
            same = pc.equal(prev.column(at), cur.column(at))
            yield paired(None, prev.filter(same), cur.filter(same))
            last = batch.slice(len(batch) - 1)
        if first is not None:
            yield paired(TaskContext.get().partitionId(), last, first)

    ranged = df.repartitionByRange(n, qcol(key), qcol(order)).sortWithinPartitions(qcol(key), qcol(order))
    found = Scratch(spark, "consecutive_pairs").keep(ranged.mapInArrow(pair_up, schema))
    # One row per partition: a bounded table.
    ends = found.filter("part is not null").select(F.lag("prev").over(Window.orderBy("part")).alias("prev"), "cur")
    return found.filter("part is null").select("prev", "cur").unionByName(ends.filter(F.col("prev")[key] == F.col("cur")[key]))
