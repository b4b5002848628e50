"""Session settings and lineage cuts shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: ANSI casts (overflow fails instead of wrapping),
# adaptive execution with runtime broadcast choice and skew-join splitting.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

INPUT_PER_PARTITION = 8 << 20  # bytes of stored input for each partition of a shuffle


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings that a session may change at runtime."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Deal rows to more partitions the larger the input is, so that no task's share grows with it.

    Adaptive execution merges partitions that turn out small.  A higher number
    set before stays.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    least = [int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(name, None) or 0)]
    spark.conf.set(name, str(max(*least, input_bytes // INPUT_PER_PARTITION)))


def local_session(cores: int = 8, partitions: int = 8, app: str = "stockledger") -> SparkSession:
    """A local session for tests and trial runs, with the UI off.

    Python workers of a local session import the package from the same
    checkout as the driver.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**JOB_CONF, "spark.sql.session.timeZone": "UTC"}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster the folder is configured and shared by all executors; only a
    session that has none (a local test) gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        folder = configured
    elif sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stockledger-ckpt-")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def lasting_folder(spark: SparkSession) -> str:
    """A folder on the cluster's shared storage that later sessions find again."""
    return (spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and cut its lineage.

    Used where a plan must read the very same rows twice (numbering after a
    range partition, generated GUIDs, iterative fixed points).
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached first, so writing the checkpoint does not compute the rows again.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's checkpoint folder and read it back.

    Cuts the lineage: later jobs read the same rows even when an executor is
    lost, and scans read only the columns they need.  Unlike :func:`checkpoint`
    it merges small partitions, and neither keeps rows in memory nor their order.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
