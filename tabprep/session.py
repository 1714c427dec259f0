"""Working locations, checkpointing and small file-system helpers.

Jobs keep intermediate tables and checkpoints in the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only on a local master, where the machine is
the cluster, is a private folder created when that setting is unset.  File
operations go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configured if it is unset locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tabprep-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tabprep/{name}/{new_version()}"


def new_version() -> str:
    """Sortable unique name: nanosecond time, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage with a reliable checkpoint.

    Unlike a local checkpoint, the data lives in the shared checkpoint folder and
    survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of one run, as Parquet in the folder that all executors share.

    A written table cuts the lineage: an executor that is lost afterwards costs no
    recomputation.  It also gives later joins the true size of their input, and
    lets adaptive execution split a join on a frequent key, which it cannot do
    right below an aggregation.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._tables = spark, work_dir(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, computed once."""
        path = f"{self._folder}/{self._tables:04d}"
        self._tables += 1
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_stamp(spark: SparkSession, path: str) -> str:
    """Path, length and time of the last change of a file."""
    jvm = spark.sparkContext._jvm
    # Spark reports its input files as URIs.
    p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return f"{path}:{status.getLen()}:{status.getModificationTime()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails rather than overwrite an existing one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def renamer(spark: SparkSession, near: str) -> Callable[[str, str], None]:
    """A function that gives a file or folder a new name, for paths on the file system of ``near``.

    It fails if the name is taken.  Of several processes that ask for one name at
    once, HDFS lets one have it.  Threads may share the function.
    """
    sc = spark.sparkContext
    files, (fs, _) = sc._jvm.org.apache.hadoop.fs, _fs(spark, near)
    # Looked up once: finding a class costs many times what a renaming does.
    hpath, context = files.Path, files.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(files.Options.Rename, 0)
    return lambda path, target: context.rename(hpath(path), hpath(target), options)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Give one file or folder a new name (see ``renamer``)."""
    renamer(spark, path)(path, target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


# Target size of one shuffle partition or input split.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    of input (at least two per core); adaptive execution then coalesces small
    partitions and splits skewed join partitions at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }
