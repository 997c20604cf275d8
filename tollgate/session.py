"""Spark session settings and table access shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC for all date/hour arithmetic, adaptive execution for runtime
# re-planning (broadcast of small sides by measured size, skew splits, partition coalescing).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tollgate", **conf: str) -> SparkSession:
    """Return a session with the engine's settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the runtime settings a job needs on an existing session."""
    for key, value in BASE_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


_READS: dict[tuple, tuple] = {}


def path_stamp(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Files, bytes and modification time of a path in any store that Spark reads; None if missing."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return None
    content = store.getContentSummary(where)
    return content.getFileCount(), content.getLength(), store.getFileStatus(where).getModificationTime()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a single file."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isFile()


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base>/<name>.parquet``.

    Reads are remembered while the path's files, bytes and modification time stay the same, so a job
    that uses a table in several branches lists its files and reads its footers once, and the
    branches share one scan node. Added or rewritten files make a new read.
    """
    path = os.path.join(base, f"{name}.parquet")
    key = (id(spark), path)
    stamp = path_stamp(spark, path)
    found = _READS.get(key)
    if found is None or found[0] != stamp or found[1].sparkSession is not spark:
        found = _READS[key] = (stamp, spark.read.parquet(path))
    return found[1]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give a CPU-heavy stage at least as many tasks as the cluster has cores.

    Large inputs already arrive in many splits and are returned unchanged; a scan of a few large
    row groups is repartitioned (by ``keys`` when given, so a later join on them reuses it).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


# Rows up to which a per-file or per-table fact table is broadcast to every task. Such rows are a
# few hundred bytes (a file id, a delimiter, a header of column names), so the bound keeps the
# broadcast in the tens of megabytes.
BROADCAST_MAX_ROWS = 100_000


def broadcast_bounded(facts: DataFrame, bound: DataFrame) -> DataFrame:
    """``facts`` marked for broadcast when ``bound`` holds at most ``BROADCAST_MAX_ROWS`` rows.

    ``bound`` is a table whose row count is an upper bound of ``facts``'s (for per-file facts, the
    file-control rows they come from); it is counted up to the limit only. Above the limit the
    join is left to a shuffle, where adaptive execution splits a file that holds many rows.
    Without the mark, the adaptive planner may broadcast the large side of a join whose sides are
    both small at run time, and the per-row work after the join then runs in as few tasks as the
    small side has partitions.
    """
    n = bound.limit(BROADCAST_MAX_ROWS + 1).count()
    return F.broadcast(facts) if n <= BROADCAST_MAX_ROWS else facts


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 1 << 22


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of about ``BATCH_BYTES``, unless the session sets a limit.

    By default a batch ends after 10,000 rows, however long their texts are; the executor and each of its
    workers then hold several copies of tens of megabytes, outside the heap.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session.

    Only a local session may go without the setting; it gets a new temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        folder = tempfile.mkdtemp(prefix="tollgate-work-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work folder, removed when the driver's JVM ends."""
    path = f"{work_folder(spark)}/{name}-{uuid.uuid4().hex}"
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(made)
    store.deleteOnExit(made)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table of the shared work folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a new computation. The shuffle files of
    the write are removed at its end, and the table when the driver's JVM ends.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark)}/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    jvm = spark.sparkContext._jvm
    made = jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)
